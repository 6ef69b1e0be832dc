"""Where terms stand in a text, and how far apart."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def places(text: str, term: str) -> np.ndarray:
    """Where ``term`` begins in ``text``, overlapping occurrences included."""
    found, at = [], text.find(term)
    while at >= 0:
        found.append(at)
        at = text.find(term, at + 1)
    return np.array(found, np.int64)


def fewest_between(text: str | None, one: str, other: str) -> int | None:
    """The fewest characters between an occurrence of each term; None without both."""
    if text is None:
        return None
    a, b = places(text, one), places(text, other)
    if not len(a) or not len(b):
        return None
    after = np.searchsorted(b, a)
    later, earlier = after < len(b), after > 0
    gaps = np.concatenate([b[after[later]] - a[later] - len(one), a[earlier] - b[after[earlier] - 1] - len(other)])
    return max(0, int(gaps.min()))


def characters_between(text: Column, one: Column, other: Column) -> Column:
    """:func:`fewest_between` as a column function; NULL for a NULL text."""
    def column(texts: pa.Array, ones: pa.Array, others: pa.Array) -> pa.Array:
        return pa.array([fewest_between(t.as_py(), a.as_py(), b.as_py()) for t, a, b in zip(texts, ones, others)], pa.int64())

    return F.arrow_udf(column, "long")(text, one, other)


def places_of(text: Column, term: Column) -> Column:
    """:func:`places` as a column function: an array, empty where the term or text is missing."""
    def column(texts: pa.Array, terms: pa.Array) -> pa.Array:
        found = [places(t.as_py(), a.as_py()).tolist() if t.is_valid and a.is_valid else [] for t, a in zip(texts, terms)]
        return pa.array(found, pa.list_(pa.int64()))

    return F.arrow_udf(column, "array<long>")(text, term)
