"""As-of joins: for each row, the latest event of its group up to the row's time.

Rows and events are sorted together by group and time in range slices, so a group with a large
share of the data is handled by many tasks. Each slice carries its latest event forward by itself;
rows before a slice's first event take the latest one of the slices before, from a table with one
row per group and slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sintonia.session import checkpoint_root


def latest_before(rows: DataFrame, events: DataFrame, group: str, time: str, name: str = "latest",
                  slices: int | None = None) -> DataFrame:
    """``rows`` with ``name``: the latest of ``events`` in the same ``group`` at or before ``time``.

    Both sides have the columns ``group`` and ``time``, and at most one event per group and time;
    ``name`` is a struct of the event's other columns and its time, as ``time``. It is NULL without such an
    event, and for rows whose group or time is NULL.
    """
    spark = rows.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    event = F.struct(F.col(time).alias("time"), *(c for c in events.columns if c not in (group, time)))
    row = F.struct(*rows.columns)
    placed = F.col(group).isNotNull() & F.col(time).isNotNull()
    both = events.where(placed).select(group, time, F.lit(0).alias("_kind"), event.alias("_event"),
                                       F.lit(None).cast(rows.select(row.alias("r")).schema["r"].dataType).alias("_row"))
    both = both.unionByName(rows.where(placed).select(group, time, F.lit(1).alias("_kind"), row.alias("_row")), True)
    # Range bounds are sampled anew for every exchange, so both branches read the same stored slices.
    checkpoint_root(spark)
    sliced = both.repartitionByRange(n, group, time, "_kind").withColumn("_slice", F.spark_partition_id()).checkpoint()

    so_far = Window.partitionBy(group, "_slice").orderBy(time, "_kind").rowsBetween(Window.unboundedPreceding, 0)
    local = sliced.withColumn("_found", F.last("_event", ignorenulls=True).over(so_far)).where("_kind = 1")
    ends = sliced.groupBy(group, "_slice").agg(F.max_by("_event", F.when(F.col("_kind") == 0, F.col(time))).alias("_end"))
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(group, "_slice", F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))
    found = local.join(carried, [group, "_slice"]).select("_row.*", F.coalesce("_found", "_carried").alias(name))
    return found.unionByName(rows.where(~placed), True)
