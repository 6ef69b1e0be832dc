"""Reading and appending monitoring tables over JDBC.

Large tables are read in parallel slices of their ``id`` range: the bounds come from
one ``min``/``max`` query, and Spark issues one range query per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sintonia.sources.schemas import SCHEMAS


def read_jdbc_table(spark: SparkSession, url: str, table: str, name: str, properties: dict[str, str],
                    columns: dict[str, str] | None = None, partitions: int = 64) -> DataFrame:
    """Read database table ``table`` as monitoring table ``name``.

    ``columns`` maps the library's column names to the database's where they differ.
    Tables with an ``id`` are split into ``partitions`` range slices on it.
    """
    schema = SCHEMAS[name]
    columns = columns or {}
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in properties.items():
        reader = reader.option(k, v)
    if "id" in schema.fieldNames():
        key = columns.get("id", "id")
        bounds = (spark.read.format("jdbc").option("url", url)
                  .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}")
                  .options(**properties).load().first())
        if bounds is not None and bounds["lo"] is not None:
            reader = (reader.option("partitionColumn", key).option("lowerBound", str(bounds["lo"]))
                      .option("upperBound", str(int(bounds["hi"]) + 1)).option("numPartitions", str(partitions)))
    raw = reader.load()
    return raw.select(*[F.col(columns.get(f.name, f.name)).cast(f.dataType).alias(f.name) for f in schema.fields])


def append_jdbc_table(df: DataFrame, url: str, table: str, properties: dict[str, str],
                      columns: dict[str, str] | None = None) -> None:
    """Append rows to a database table, renaming columns to the database's names."""
    columns = columns or {}
    out = df.select(*[F.col(c).alias(columns.get(c, c)) for c in df.columns])
    writer = out.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
    for k, v in properties.items():
        writer = writer.option(k, v)
    writer.save()
