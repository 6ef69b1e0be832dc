"""Keeping CPU-heavy per-row work spread over the cluster.

Matching and highlighting cost CPU per story byte.  A table stored as a few large
files (or one Parquet row group) scans as a few tasks, and a broadcast join keeps
that layout, so all of the text work would run on a handful of cores.
:func:`spread` hash-partitions such an input by its key, but only when it has fewer
partitions than the cluster can run at once; a large table already scans as
thousands of splits and is left exactly as it is, adding no shuffle.  Hash
partitioning on a key (not round-robin) keeps the placement identical when a lost
task is recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def shuffle_tasks(spark: SparkSession) -> int:
    """Tasks over which to deal rows that cost much more than their size tells."""
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def spread(df: DataFrame, key: str, source: DataFrame | None = None) -> DataFrame:
    """``df`` hash-partitioned by ``key`` if it has fewer partitions than the cluster's cores.

    ``source`` is the stored table that ``df`` selects from, where that is more than a scan:
    its partitions can be counted without running anything.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    if (source or df).rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism:
        return df
    return df.repartition(shuffle_tasks(spark), key)
