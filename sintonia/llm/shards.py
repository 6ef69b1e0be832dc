"""Cutting a corpus into shards of bounded size by extendible hashing.

A document belongs to the bucket that the first bits of its hash name. The directory has an
entry for each value of the first ``depth`` bits; it doubles until no entry is too large. A
bucket is the shortest prefix whose documents fit together, so only oversized buckets are
split, and a later run over a grown corpus moves only documents of buckets that outgrew the
limit.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sintonia.llm.frames import free_name, saved
from sintonia.operators.joins import join_small

SHARD_BYTES = 64 << 20
_DEEPEST = 62


def _entry(value: Column, depth: int) -> Column:
    """The first ``depth`` bits of a hash as a number."""
    return F.shiftrightunsigned(value, 64 - depth)


def _directory(docs: DataFrame, limit: int, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame, int]:
    """The rows' ids, hashes and sizes, the shard of each directory entry, and the directory's depth."""
    rows = saved(docs.select(id_col, F.xxhash64(id_col, text_col).alias("hash"),
                             F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("bytes")))
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    depth = min(_DEEPEST, 2 + max(0, math.ceil(math.log2(max(1, total) / limit))))
    too_large = (F.col("bytes") > limit) & (F.col("low") != F.col("high"))
    while True:
        entries = saved(rows.groupBy(_entry(F.col("hash"), depth).alias("entry")).agg(
            F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("docs"), F.min("hash").alias("low"),
            F.max("hash").alias("high")))
        if depth >= _DEEPEST or entries.where(too_large).isEmpty():
            break
        depth = min(_DEEPEST, depth + 2)

    # Every prefix of every entry, with what it would hold; the shortest that fits is the bucket.
    prefixes = entries.withColumn("bits", F.explode(F.sequence(F.lit(0), F.lit(depth))))
    prefixes = prefixes.withColumn("prefix", F.call_function(
        "shiftright", F.col("entry"), (F.lit(depth) - F.col("bits")).cast("int")))
    fitting = prefixes.groupBy("bits", "prefix").agg(
        F.sum("bytes").alias("bytes"), F.sum("docs").alias("docs"), F.min("low").alias("low"),
        F.max("high").alias("high")).where(~too_large | (F.col("bits") == depth))
    buckets = (prefixes.select("entry", "bits", "prefix").join(fitting, ["bits", "prefix"]).groupBy("entry")
               .agg(F.min(F.struct("bits", "prefix", "bytes", "docs")).alias("bucket")))
    # A leading letter keeps the bits text when the name is read back from a folder.
    name = F.when(F.col("bucket.bits") == 0, F.lit("all")).otherwise(F.concat(F.lit("b"), F.call_function(
        "lpad", F.bin("bucket.prefix"), F.col("bucket.bits"), F.lit("0"))))
    return rows, saved(buckets.select("entry", name.alias("shard"), F.col("bucket.bytes").alias("shard_bytes"),
                                      F.col("bucket.docs").alias("shard_docs"))), depth


def assign(docs: DataFrame, limit: int = SHARD_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The shard of every row: the id, ``bytes`` (UTF-8, 0 for NULL), ``shard`` (``b`` and its
    hash prefix in bits, ``all`` if one shard holds everything), ``shard_bytes`` and ``shard_docs``.

    Every shard holds at most ``limit`` bytes, except one of a single larger document or of
    rows equal in id and text, which no hash can part. NULL and repeated ids are no problem:
    the hash covers id and text. An empty table has no shards.
    """
    rows, directory, depth = _directory(docs, limit, id_col, text_col)
    return (join_small(rows.withColumn("entry", _entry(F.col("hash"), depth)), directory, ["entry"])
            .select(id_col, "bytes", "shard", "shard_bytes", "shard_docs"))


def write(docs: DataFrame, path: str, limit: int = SHARD_BYTES, id_col: str = "doc_id",
          text_col: str = "text") -> None:
    """Writes ``docs`` to the new folder ``path``, one subfolder ``shard=...`` for each shard.

    An input column named ``shard`` is replaced. Texts are moved once, straight to their shard.
    """
    _, directory, depth = _directory(docs, limit, id_col, text_col)
    key = free_name(docs, "s_entry")
    placed = docs.drop("shard").withColumn(key, _entry(F.xxhash64(id_col, text_col), depth))
    placed = join_small(placed, directory.select(F.col("entry").alias(key), "shard"), [key]).drop(key)
    placed.hint("rebalance", F.col("shard")).write.partitionBy("shard").parquet(path)


def contents(written: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The columns of :func:`assign`, taken from shards that :func:`write` has written."""
    rows = written.select(id_col, F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("bytes"), "shard")
    sizes = saved(rows.groupBy("shard").agg(F.sum("bytes").alias("shard_bytes"), F.count(F.lit(1)).alias("shard_docs")))
    return join_small(rows, sizes, ["shard"]).select(id_col, "bytes", "shard", "shard_bytes", "shard_docs")
