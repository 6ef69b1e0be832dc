"""Fill-in-the-middle: documents rearranged so that a model learns to write what belongs between.

A text is cut into prefix, middle and suffix at the ends of lines or of characters, and the
middle is moved to the end, behind marks. Cuts are drawn from a digest of the document's id, so
every run cuts alike.

Texts stay UTF-8 bytes throughout. To convert between bytes and characters, only characters of
several bytes are indexed: where each begins, and how many bytes above one a character all so
far take. Between them, and in plain ASCII texts everywhere, a position is a plain difference.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sintonia.llm.frames import free_name, text_or_empty

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ADDED = ("n", "form", "prefix_chars", "middle_chars", "output")


class WideCharacters(NamedTuple):
    """The characters of a UTF-8 text that take more than one byte."""

    at: np.ndarray      # byte where each begins
    excess: np.ndarray  # bytes above one a character before the first, the second, ..., after the last

    @classmethod
    def of(cls, text: np.ndarray) -> WideCharacters:
        at = np.flatnonzero(text >= 0xC0)
        lead = text[at]
        extra = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        return cls(at, np.concatenate([[0], np.cumsum(extra)]))

    def characters(self, offsets):
        """The characters before each byte offset; an offset never lies inside a character."""
        return offsets - self.excess[np.searchsorted(self.at, offsets)]

    def offsets(self, characters):
        """The bytes that the first so many characters take."""
        return characters + self.excess[np.searchsorted(self.at - self.excess[:-1], characters)]


def draws(id_col: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32, the same for an id and seed in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_col.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def cut(text: np.ndarray, first: int, second: int, unit: str = "line") -> tuple[int, int, int, int, int]:
    """Where prefix and middle end after ``first % (n + 1)`` and ``second % (n + 1)`` of the text's
    n units, the smaller first: n, both ends in bytes, and both in characters."""
    wide = WideCharacters.of(text)
    if unit == "line":
        ends = np.flatnonzero(text == 0x0A) + 1
        n = len(ends) + int(len(text) > (ends[-1] if len(ends) else 0))
        places = sorted((first % (n + 1), second % (n + 1)))
        a, b = (0 if not k else len(text) if k > len(ends) else int(ends[k - 1]) for k in places)
        return n, a, b, int(wide.characters(a)), int(wide.characters(b))
    n = len(text) - int(wide.excess[-1])
    places = sorted((first % (n + 1), second % (n + 1)))
    return n, *(int(wide.offsets(k)) for k in places), *places


def _rearranged(unit: str):
    p, s, m = (mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE))

    def column(texts: pa.Array, forms: pa.Array, firsts: pa.Array, seconds: pa.Array) -> pa.Array:
        rows = []
        for text, form, first, second in zip(texts.cast(pa.binary()), forms.to_pylist(), firsts.to_pylist(),
                                             seconds.to_pylist()):
            text = text.as_py()
            n, a, b, before_a, before_b = cut(np.frombuffer(text, np.uint8), first, second, unit)
            if form == "plain" or not n or any(mark in text for mark in (p, s, m)):
                rows.append((n, "plain", None, None, text))
                continue
            whole = memoryview(text)
            ends = (p, whole[:a], s, whole[b:]) if form == "psm" else (s, whole[b:], p, whole[:a])
            rows.append((n, form, before_a, before_b - before_a, b"".join((*ends, m, whole[a:b]))))
        n, form, prefix, middle, output = zip(*rows) if rows else ((),) * 5
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()),
             pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())], list(ADDED))

    return F.arrow_udf(column, "n long, form string, prefix_chars long, middle_chars long, output string")


def rearrange(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 7, share: int = 100,
              suffix_first: int = 50, unit: str = "line") -> DataFrame:
    """``docs`` with each text rearranged for filling in its middle.

    Adds ``n`` (units of the text), ``form``, ``prefix_chars`` and ``middle_chars`` (characters)
    and ``output``. Of all texts, ``share`` percent are rearranged, and ``suffix_first`` percent
    of these have the form ``spm``, suffix before prefix; the others are ``psm``. The rest is
    ``plain``: its output is the text, without counts. So is an empty text and one that contains
    a mark. A ``unit`` is a line with its end or a ``character``.

    NULL counts as an empty text. Equal ids are cut by the same draws; NULL ids share theirs.
    Input columns named like an added one are replaced. An empty table stays empty.
    """
    if unit not in ("line", "character"):
        raise ValueError(f"unit must be 'line' or 'character', got {unit!r}")
    docs = docs.drop(*ADDED)
    first, second, third, fourth = draws(F.col(id_col), seed)
    form = F.when(third % 100 >= share, "plain").when(fourth % 100 < suffix_first, "spm").otherwise("psm")
    made = free_name(docs, "made")
    cuts = docs.withColumn(made, _rearranged(unit)(text_or_empty(text_col), form, first, second))
    return cuts.select(*docs.columns, *(F.col(f"{made}.{c}").alias(c) for c in ADDED))


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`rearrange` made ``output`` from."""
    before, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)
    lead = F.lit(len(PREFIX) + 1)
    rest = F.substring(before, lead, F.length(before))
    psm = F.concat(F.substring_index(rest, SUFFIX, 1), middle, F.substring_index(rest, SUFFIX, -1))
    spm = F.concat(F.substring_index(rest, PREFIX, -1), middle, F.substring_index(rest, PREFIX, 1))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
