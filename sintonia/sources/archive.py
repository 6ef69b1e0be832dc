"""Listing a recording archive.

Two listers return the same columns: ``path`` (relative to the root, with a
leading ``/``), ``name`` and ``size``.  Neither opens a file.

* :func:`list_archive` walks a mounted archive (local disk or a network share
  mounted on every executor).  The driver expands only the first levels of the
  tree; the subtrees are then walked by Spark tasks in parallel, so a large
  archive is never listed by one process.  Empty files are included.
* :func:`list_archive_files` uses Spark's ``binaryFile`` source, which also works on
  HDFS or object stores.  Spark's file sources skip zero-byte files and names
  starting with ``_`` or ``.``, so empty recordings do not appear in that listing.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LISTING_SCHEMA = "path string, name string, size long"


def _uri_path(col: F.Column) -> F.Column:
    """Decoded path part of a file URI such as ``file:/a/b`` or ``hdfs://nn/a/b``."""
    tail = F.regexp_extract(col, r"^[A-Za-z][A-Za-z0-9+.\-]*:(?://[^/]*)?(/.*)$", 1)
    tail = F.when(tail == "", col).otherwise(tail)
    return F.try_url_decode(F.regexp_replace(tail, r"\+", "%2B"))


def _local_root(root: str) -> str:
    if root.startswith("file:"):
        return "/" + root[len("file:"):].lstrip("/")
    return root


def _walk(root: str):
    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            stack = list(pdf["dir"])
            while stack:
                rel = stack.pop()
                try:
                    entries = list(os.scandir(root + rel))
                except FileNotFoundError:
                    continue
                for e in entries:
                    child = f"{rel}/{e.name}" if rel != "/" else f"/{e.name}"
                    if e.is_dir(follow_symlinks=False):
                        stack.append(child)
                    elif e.is_file(follow_symlinks=False):
                        out.append((child, e.name, e.stat(follow_symlinks=False).st_size))
            yield pd.DataFrame(out, columns=["path", "name", "size"])
    return walk


def list_archive(spark: SparkSession, root: str, fan_out_levels: int = 2) -> DataFrame:
    """List every file under a mounted archive ``root``, walking subtrees on the executors."""
    base = _local_root(root).rstrip("/")
    files, frontier = [], ["/"]
    for _ in range(fan_out_levels):
        nxt = []
        for rel in frontier:
            for e in os.scandir(base + rel):
                child = f"{rel}/{e.name}" if rel != "/" else f"/{e.name}"
                if e.is_dir(follow_symlinks=False):
                    nxt.append(child)
                elif e.is_file(follow_symlinks=False):
                    files.append((child, e.name, e.stat(follow_symlinks=False).st_size))
        frontier = nxt
    shallow = spark.createDataFrame(files, LISTING_SCHEMA)
    if not frontier:
        return shallow
    dirs = spark.createDataFrame([(d,) for d in frontier], "dir string")
    deep = dirs.repartition(min(len(frontier), spark.sparkContext.defaultParallelism * 4), "dir") \
        .mapInPandas(_walk(base), LISTING_SCHEMA)
    return shallow.unionByName(deep)


def list_archive_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """List the non-empty files under ``root`` with Spark's ``binaryFile`` source.

    ``glob`` optionally filters file names (for example ``*.{mp3,mp4}``).  Only the
    file listing is used: ``content`` is never selected, so no file is read.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(root).select("path", "length")
    root_path = root.rstrip("/").split("://", 1)[-1]
    root_path = root_path[root_path.index("/"):] if "/" in root_path else root_path
    rel = F.substring(_uri_path(F.col("path")), len(root_path) + 1, 1 << 30)
    return files.select(rel.alias("path"), F.col("length").alias("size")).select(
        "path", F.element_at(F.split("path", "/"), -1).alias("name"), "size")
