"""Typing form fields without failing a batch.

A web form posts text.  :func:`coerce_field` turns one text column into a typed value
and an error message, so one malformed row yields an error in its own row instead of
failing the whole job, as a strict (ANSI) cast would.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sintonia.functions.text import utf16_length

# Field types accepted by coerce_field and the Spark type each produces.
FIELD_TYPES = {"int": "bigint", "float": "double", "date": "date", "string": "string"}


def coerce_field(raw: Column, kind: str, width: int | None = None, required: bool = False) -> Column:
    """A struct ``(value, error)`` for one text field.

    ``int`` accepts an optional minus sign and digits; ``float`` a decimal number;
    ``date`` a real ``yyyy-MM-dd`` date; ``string`` any text of at most ``width``
    UTF-16 units.  NULL is a valid value unless ``required``.
    """
    if kind == "int":
        value = F.when(raw.rlike(r"^-?[0-9]+$"), raw.try_cast("bigint"))
    elif kind == "float":
        value = F.when(raw.rlike(r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"), raw.try_cast("double"))
    elif kind == "date":
        parsed = F.try_to_date(raw, "yyyy-MM-dd")
        value = F.when(parsed.isNotNull() & (F.date_format(parsed, "yyyy-MM-dd") == raw), parsed)
    elif kind == "string":
        value = raw if width is None else F.when(utf16_length(raw) <= width, raw)
    else:
        raise ValueError(f"unknown field type {kind!r}; expected one of {sorted(FIELD_TYPES)}")
    bad = F.lit(f"longer than {width} characters" if kind == "string" else f"not a valid {kind}")
    error = (F.when(raw.isNull(), F.lit("required") if required else F.lit(None).cast("string"))
             .when(value.isNull(), bad))
    return F.struct(value.cast(FIELD_TYPES[kind]).alias("value"), error.alias("error"))
