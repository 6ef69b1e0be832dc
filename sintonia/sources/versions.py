"""A small table that is replaced as a whole while others read it.

Every update is written to a new folder ``v<number>``. Readers take the newest one that is
complete, so an update that fails halfway is never seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _folder(spark: SparkSession, path: str):
    """The file system of ``path``, and its versions: number to whether it is complete."""
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    folder = new_path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [s.getPath() for s in files.listStatus(folder)] if files.exists(folder) else []
    return files, {int(p.getName()[1:]): files.exists(new_path(p, "_SUCCESS"))
                   for p in found if p.getName()[:1] == "v" and p.getName()[1:].isdigit()}


def read_version(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest complete version; an empty table if there is none yet."""
    complete = [n for n, done in _folder(spark, path)[1].items() if done]
    if not complete:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/v{max(complete)}")


def write_version(df: DataFrame, path: str) -> int:
    """Writes ``df`` as the next version and returns its number."""
    number = max(_folder(df.sparkSession, path)[1], default=0) + 1
    df.write.mode("errorifexists").parquet(f"{path}/v{number}")
    return number


def drop_version(spark: SparkSession, path: str, number: int) -> None:
    """Removes a version. Only for the run that wrote it."""
    _folder(spark, path)[0].delete(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/v{number}"), True)
