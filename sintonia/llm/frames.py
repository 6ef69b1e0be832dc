"""Small helpers shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sintonia.session import checkpoint_root

#: The ASCII white space that separates words: space, tab, line feeds, form feed, return.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def free_name(df: DataFrame, name: str) -> str:
    """``name`` with underscores in front until no column of ``df`` is called that."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that lost executors cost no recomputation
    and several readers see the same rows."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def text_or_empty(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def share_of_a_task(df: DataFrame, rows: int) -> int:
    """The rows of one evenly filled shuffle partition, at least 1."""
    return max(1, rows // int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def dealt(df: DataFrame, key: str) -> DataFrame:
    """``df`` over all shuffle partitions: for few narrow rows that are about to become many."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)
