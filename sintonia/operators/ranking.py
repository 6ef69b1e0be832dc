"""Row numbers per group without gathering a whole group into one task.

``row_number().over(Window.partitionBy(g).orderBy(o))`` sends every row of a group
to one task, so a user or directory holding a third of the data would stall the
job.  Two forms avoid that:

* :func:`top_ranks` keeps ranks ``lo..hi`` of each group.  For ``hi`` up to
  Spark's window group-limit threshold the planner inserts a partial
  ``WindowGroupLimit`` before the shuffle, so each group reaches the final task
  with at most ``hi`` rows per map partition.
* :func:`grouped_row_number` numbers every row of every group.  Rows are
  range-partitioned on (group, order), so a hot group is split into consecutive
  slices across tasks.  Each slice is numbered locally, and the sizes of earlier
  slices of the same group, a table with one row per (group, slice), give the
  offset to add.

The order must be total (unique per group), for example by ending it with a key, so
that every recomputation after a lost executor numbers rows the same way.  The sliced
rows are checkpointed to the session's checkpoint folder, which cuts the lineage
there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sintonia.session import checkpoint_root


def top_ranks(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], lo: int, hi: int,
              name: str = "rank") -> DataFrame:
    """Rows ranked ``lo..hi`` (1-based, inclusive) within each group by ``order``.

    Up to Spark's window group-limit threshold the rank filter is planned with a
    partial limit before the shuffle; beyond it (a deep page) the ranks come from
    :func:`grouped_row_number`, which never gathers a group in one task.
    """
    if lo < 1 or hi < lo:
        raise ValueError(f"rank range must satisfy 1 <= lo <= hi, got {lo}..{hi}")
    threshold = int(df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000"))
    if hi > threshold:
        ranked = grouped_row_number(df, group_cols, order, name).withColumn(name, F.col(name).cast("int"))
    else:
        w = Window.partitionBy(*group_cols).orderBy(*order)
        ranked = df.withColumn(name, F.row_number().over(w))
    return ranked.where((F.col(name) >= lo) & (F.col(name) <= hi))


def grouped_row_number(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                       name: str = "rank", slices: int | None = None) -> DataFrame:
    """Adds ``name``: 1-based position of each row within its group by ``order``.

    With no group columns the numbering is global.  ``slices`` is the number of range
    partitions (default: ``spark.sql.shuffle.partitions``).
    """
    group_cols = list(group_cols)
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    range_keys = [F.col(c).asc_nulls_first() for c in group_cols] + list(order)
    # The slice numbers feed two branches (local numbering and slice sizes).  Spark
    # samples range bounds afresh for every exchange, so the sliced rows are
    # checkpointed once to reliable storage and both branches read the same slices;
    # this also keeps the (often expensive) input from being computed twice.
    checkpoint_root(spark)
    sliced = df.repartitionByRange(n, *range_keys).withColumn("_slice", F.spark_partition_id()).checkpoint()

    local_w = Window.partitionBy(*group_cols, "_slice").orderBy(*order)
    local = sliced.withColumn("_local", F.row_number().over(local_w))

    sizes = sliced.groupBy(*group_cols, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*group_cols, "_slice",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))

    keyed = offsets.select(*[F.col(c).alias(f"_o_{c}") for c in group_cols], F.col("_slice").alias("_o_slice"),
                           "_offset")
    cond = local["_slice"] == keyed["_o_slice"]
    for c in group_cols:
        cond = cond & local[c].eqNullSafe(keyed[f"_o_{c}"])
    joined = local.join(keyed, cond, "inner")
    return (
        joined.withColumn(name, (F.col("_local") + F.col("_offset")).cast("long"))
        .drop("_local", "_offset", "_slice", "_o_slice", *[f"_o_{c}" for c in group_cols])
    )


def grouped_neighbors(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], value_col: str,
                      position: str = "position", prev_name: str = "prev_value", next_name: str = "next_value",
                      slices: int | None = None) -> DataFrame:
    """Adds the 1-based ``position`` within each group and the ``value_col`` of the rows
    just before and after, NULL at the ends of a group.

    One pass over range-partitioned slices: positions, lag and lead are computed inside
    each slice, and the rows at a slice's edges take their missing neighbour from a
    per-slice table (first and last value, row count) that has one row per (group,
    slice).  No self-join of the data is needed.
    """
    group_cols = list(group_cols)
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    range_keys = [F.col(c).asc_nulls_first() for c in group_cols] + list(order)
    checkpoint_root(spark)
    sliced = df.repartitionByRange(n, *range_keys).withColumn("_slice", F.spark_partition_id()).checkpoint()

    w = Window.partitionBy(*group_cols, "_slice").orderBy(*order)
    whole = Window.partitionBy(*group_cols, "_slice")
    local = (sliced.withColumn("_local", F.row_number().over(w))
             .withColumn("_prev", F.lag(value_col).over(w))
             .withColumn("_next", F.lead(value_col).over(w))
             .withColumn("_n", F.count(F.lit(1)).over(whole)))
    edges = (local.where((F.col("_local") == 1) | (F.col("_local") == F.col("_n")))
             .groupBy(*group_cols, "_slice")
             .agg(F.max(F.when(F.col("_local") == 1, F.col(value_col))).alias("_first"),
                  F.max(F.when(F.col("_local") == F.col("_n"), F.col(value_col))).alias("_last"),
                  F.max("_n").alias("_size")))
    across = Window.partitionBy(*group_cols).orderBy("_slice")
    edges = edges.select(
        *[F.col(c).alias(f"_e_{c}") for c in group_cols], F.col("_slice").alias("_e_slice"),
        F.coalesce(F.sum("_size").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lag("_last").over(across).alias("_prev_last"),
        F.lead("_first").over(across).alias("_next_first"),
    )
    cond = local["_slice"] == edges["_e_slice"]
    for c in group_cols:
        cond = cond & local[c].eqNullSafe(edges[f"_e_{c}"])
    joined = local.join(edges, cond, "inner")
    return (joined
            .withColumn(position, (F.col("_local") + F.col("_offset")).cast("long"))
            .withColumn(prev_name, F.when(F.col("_local") == 1, F.col("_prev_last")).otherwise(F.col("_prev")))
            .withColumn(next_name, F.when(F.col("_local") == F.col("_n"), F.col("_next_first"))
                        .otherwise(F.col("_next")))
            .drop("_slice", "_local", "_prev", "_next", "_n", "_e_slice", "_offset", "_prev_last", "_next_first",
                  *[f"_e_{c}" for c in group_cols]))
