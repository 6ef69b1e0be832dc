"""Reading the monitoring tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sintonia.sources.buckets import bucketed_name
from sintonia.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table in full (deleted and repeated rows included) by its declared schema.

    The schema is applied at the scan, so Parquet column types that disagree with the
    declaration fail the job instead of being coerced, and projections and filters
    written downstream are pushed into the Parquet reader.  Where the session knows a
    bucketed copy (:func:`sintonia.sources.buckets.store_bucketed`), that is read.
    """
    if spark.catalog.tableExists(bucketed_name(root, name)):
        return spark.table(bucketed_name(root, name))
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the tables under one root: ``Tables(spark, root).radio_news``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
