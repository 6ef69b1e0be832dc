"""Tables stored by buckets of a key.

Two uses, both with a fixed number of buckets:

* :func:`store_bucketed` keeps a copy of a monitoring table in Spark's own bucketed layout. Jobs
  of the session read that copy from then on, and joins on the key leave its rows where they are:
  for stories, transcripts no longer cross the network.
* :func:`create_keyed`, :func:`edit_keyed` and :func:`read_keyed` keep a table of which an edit
  rewrites only the buckets that hold the edited keys. A list of the folders in use is written as
  a new version last, so readers see an edit whole or not at all.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sintonia.sources.schemas import SCHEMAS
from sintonia.sources.versions import read_version, write_version

FOLDERS = "bucket int, folder string"


def bucketed_name(root: str, name: str) -> str:
    """The catalog name under which the bucketed copy of a table is known."""
    return f"sintonia_{name}_{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"


def store_bucketed(spark: SparkSession, root: str, name: str, path: str, buckets: int, key: str = "id") -> DataFrame:
    """Writes a monitoring table to a new ``path`` in ``buckets`` and has this session's jobs read it there.

    Choose at least ``spark.sql.shuffle.partitions`` buckets, or Spark may prefer to move the rows. Call it again
    for a new path when the table has changed.
    """
    table, written = spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet"), f"w{uuid.uuid4().hex}"
    table.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(written)
    spark.sql(f"DROP TABLE {written}")
    return open_bucketed(spark, root, name, path, buckets, key)


def open_bucketed(spark: SparkSession, root: str, name: str, path: str, buckets: int, key: str = "id") -> DataFrame:
    """Has this session's jobs read a table where :func:`store_bucketed` wrote it, maybe in an earlier session."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SCHEMAS[name])
    known = bucketed_name(root, name)
    spark.sql(f"DROP TABLE IF EXISTS {known}")  # the files stay: the table only points to them
    spark.sql(f"CREATE TABLE {known} ({columns}) USING parquet OPTIONS (path :path) "
              f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS", {"path": path})
    return spark.table(known)


def _bucket(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def _write_buckets(table: DataFrame, path: str, keys: Sequence[str], buckets: int) -> tuple[str, set[int]]:
    folder = f"{path}/rows-{uuid.uuid4().hex}"
    table.withColumn("bucket", _bucket(keys, buckets)).repartition("bucket").write.partitionBy("bucket").parquet(folder)
    written = table.sparkSession.read.schema("bucket int").parquet(folder).distinct().collect()
    return folder, {r["bucket"] for r in written}


def create_keyed(table: DataFrame, path: str, keys: Sequence[str], buckets: int) -> None:
    """Writes ``table`` to a new ``path`` so that :func:`edit_keyed` can change it by ``keys``."""
    folder, filled = _write_buckets(table, path, keys, buckets)
    rows = [(k, folder if k in filled else None) for k in range(buckets)]
    write_version(table.sparkSession.createDataFrame(rows, FOLDERS).coalesce(1), f"{path}/folders")


def _folders(spark: SparkSession, path: str) -> dict[int, str | None]:
    """Where each bucket is: one small row for each, however large the table."""
    return dict(map(tuple, read_version(spark, f"{path}/folders", FOLDERS).collect()))


def _read_buckets(spark: SparkSession, folders: dict[int, str | None], schema) -> DataFrame:
    paths = [f"{folder}/bucket={k}" for k, folder in folders.items() if folder]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_keyed(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table as the last complete edit left it."""
    return _read_buckets(spark, _folders(spark, path), schema)


def edit_keyed(spark: SparkSession, path: str, schema, keys: Sequence[str], edited: DataFrame,
               change: Callable[[DataFrame], DataFrame]) -> int:
    """Changes rows by key, rewriting only the buckets of the keys in ``edited``; returns how many those are.

    ``change`` gets the rows of these buckets and returns what they shall be. It may add, change and
    remove rows, but only with keys that are in ``edited``. No keys change nothing. Of two edits at
    once, one fails without effect.
    """
    folders = _folders(spark, path)
    touched = {r["bucket"] for r in edited.select(_bucket(keys, len(folders)).alias("bucket")).distinct().collect()}
    if not touched:
        return 0
    before = _read_buckets(spark, {k: folders[k] for k in touched}, schema)
    folder, filled = _write_buckets(change(before), path, keys, len(folders))
    if not filled <= touched:
        raise ValueError("an edit may only write rows with the keys that it names")
    rows = [(k, (folder if k in filled else None) if k in touched else old) for k, old in folders.items()]
    write_version(spark.createDataFrame(rows, FOLDERS).coalesce(1), f"{path}/folders")
    return len(touched)
