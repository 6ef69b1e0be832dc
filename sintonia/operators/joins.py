"""Join helpers that check sizes before broadcasting and split hot keys.

* :func:`fits_broadcast` counts a side's rows and bytes where they are read, and
  shuffles only the counts.
* :func:`join_small` broadcasts a side only when the probe passes, else it falls
  back to :func:`skew_join`.
* :func:`skew_join` finds the keys of the large side that hold more than
  ``hot_key_rows`` rows, spreads those rows over ``salt_buckets`` salts and
  replicates the matching rows of the other side once per salt.  Cold keys keep a
  single salt, so nothing is replicated for them.  The hot-key table has at most
  ``rows / hot_key_rows`` entries, which is what makes broadcasting it safe.

Salts are hashes of row content, never random numbers, so a recomputed task after a
lost executor sends every row to the same place as the first attempt.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sintonia.config import DEFAULT, Tuning, effective


def _width(df: DataFrame) -> Column:
    """Bytes of a row: the length of strings and binaries, 8 for plain values, JSON for nested ones."""
    total = F.lit(0).cast("long")
    for name, kind in df.dtypes:
        c = df[name]
        if kind in ("string", "binary"):
            total = total + F.coalesce(F.octet_length(c), F.lit(0))
        elif kind.startswith(("array", "map", "struct")):
            total = total + F.coalesce(F.octet_length(F.to_json(F.struct(c))), F.lit(0))
        else:
            total = total + 8
    return total


def fits_broadcast(df: DataFrame, tuning: Tuning = DEFAULT) -> bool:
    """True when ``df`` has at most ``broadcast_max_rows`` rows and ``broadcast_max_bytes``.

    Every task counts the rows and bytes that it reads, and only these two numbers are
    shuffled, one row for each task.
    """
    tuning = effective(tuning, df.sparkSession)
    probe = df.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(_width(df)), F.lit(0)).alias("b")).first()
    return probe["n"] <= tuning.broadcast_max_rows and probe["b"] <= tuning.broadcast_max_bytes


def hot_keys(df: DataFrame, keys: Sequence[str], tuning: Tuning = DEFAULT) -> DataFrame:
    """Keys of ``df`` holding more than ``hot_key_rows`` rows (partial aggregation first)."""
    tuning = effective(tuning, df.sparkSession)
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return (
        df.where(present)
        .groupBy(*keys).count()
        .where(F.col("count") > tuning.hot_key_rows)
        .select(*keys, F.lit(True).alias("_hot"))
    )


def skew_join(big: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner",
              tuning: Tuning = DEFAULT, salt_cols: Sequence[str] | None = None) -> DataFrame:
    """Equi join on ``keys`` that splits hot keys of ``big`` over several tasks.

    ``how`` may be inner, left, left_semi or left_anti (``big`` is the left side).
    ``salt_cols`` are the ``big`` columns hashed into the salt; by default all of them.
    Rows of ``big`` with a NULL key match nothing and are always spread.
    """
    keys = list(keys)
    tuning = effective(tuning, big.sparkSession)
    hot = F.broadcast(hot_keys(big, keys, tuning))
    salt_src = [F.col(c) for c in (salt_cols or big.columns)]
    unmatched = reduce(or_, [F.col(k).isNull() for k in keys])
    big_s = (
        big.join(hot, keys, "left")
        .withColumn("_salt", F.when(F.col("_hot") | unmatched, F.pmod(F.xxhash64(*salt_src), F.lit(tuning.salt_buckets)))
                    .otherwise(F.lit(0)).cast("int"))
        .drop("_hot")
    )
    replicas = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(tuning.salt_buckets - 1))).otherwise(
        F.array(F.lit(0)))
    other_s = other.join(hot, keys, "left").withColumn("_salt", F.explode(replicas)).drop("_hot")
    return big_s.join(other_s, keys + ["_salt"], how).drop("_salt")


def join_small(big: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "inner",
               tuning: Tuning = DEFAULT, bound: DataFrame | None = None) -> DataFrame:
    """Join ``big`` to a side expected to be small: broadcast if the probe passes, else salt.

    ``bound`` is an optional DataFrame at least as large as ``small`` (for example the
    raw rows before ``small`` removes repeats); probing it instead of ``small`` keeps
    the probe a bounded scan rather than a full aggregation.
    """
    if fits_broadcast(small if bound is None else bound, tuning):
        return big.join(F.broadcast(small), list(keys), how)
    return skew_join(big, small, keys, how, tuning)
