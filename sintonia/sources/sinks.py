"""Writing results: tables, date-partitioned snapshots and JSON exports.

Writers never overwrite: each call writes to a path that must not exist yet, so a
job can never clobber a table it is reading.  Reading the written data back gives
callers a DataFrame whose lineage starts at the files, not at the whole job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sintonia.sources.schemas import DATE_PARTITIONS, SCHEMAS

SNAPSHOT_DATE_COLUMN = "snapshot_date"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and return the written table."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_snapshot(df: DataFrame, name: str, path: str) -> DataFrame:
    """Write one monitoring table unchanged; fact tables are partitioned by calendar date.

    Rows with a NULL date go to Spark's default (NULL) partition.  Rows are first
    range-partitioned on (date, first column), so each date is written by one or a
    few tasks (few files per date folder) while a very busy date is still split
    across several tasks.  Returns the written table read back with its declared
    schema (the partition column dropped).
    """
    date_col = DATE_PARTITIONS.get(name)
    if date_col is None:
        df.write.mode("errorifexists").parquet(path)
        return df.sparkSession.read.schema(SCHEMAS[name]).parquet(path)
    keyed = df.withColumn(SNAPSHOT_DATE_COLUMN, F.to_date(F.col(date_col)))
    keyed = keyed.repartitionByRange(F.col(SNAPSHOT_DATE_COLUMN), F.col(df.columns[0]))
    keyed.write.mode("errorifexists").partitionBy(SNAPSHOT_DATE_COLUMN).parquet(path)
    back = df.sparkSession.read.schema(SCHEMAS[name]).parquet(path)
    return back.select(*SCHEMAS[name].names)


def to_json_rows(df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``json``: every column of the row as one JSON object, NULLs kept."""
    return df.select(*keep, F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("json"))


def write_json_lines(df: DataFrame, path: str) -> DataFrame:
    """Write each row as one JSON object per line (NULL fields kept) to a new ``path``.

    Returns the written lines as a one-column ``json`` DataFrame.
    """
    df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("value")) \
        .write.mode("errorifexists").text(path)
    return df.sparkSession.read.text(path).withColumnRenamed("value", "json")
