"""Exact duplicates by sorting whole texts.

Texts are range-partitioned by sampled splitters and sorted (spilling to disk as needed), so
equal texts become neighbours; neighbours are compared as whole texts and the smallest id of
each run stays. Two things keep the sort even:

* splitters come from the first ``LEAD`` characters and a hash, so they stay small however
  long texts are, and documents that share a preamble still spread out;
* a text with more copies than half of a task's fair share is sorted in numbered portions.
  Its smallest id and size come from grouping such texts first on each task, then over all:
  every task passes on one row for each of them. Hashes only decide which texts are cut into
  portions, never which are equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sintonia.llm.frames import SPACE, free_name, saved, share_of_a_task, text_or_empty

LEAD = 48
ADDED = ("keep_id", "group_size", "kept", "text_sha256")


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with what became of each row among the rows of equal text.

    Adds ``keep_id`` (smallest id of the group), ``group_size``, ``kept`` and ``text_sha256``
    (of the normalised text, lowercase hex). Texts are equal when they are identical after
    each run of ASCII white space is made one space; NULL counts as empty.

    Of rows that repeat the smallest id too, one stays. A NULL id is never the smallest unless
    the group has no other. Input columns named like an added one are replaced. An empty table
    stays empty.
    """
    docs = docs.drop(*ADDED)
    norm, lead, digest, portion, place, total_id, total_size = (free_name(docs, f"x_{n}") for n in (
        "norm", "lead", "hash", "portion", "place", "id", "size"))
    rows = docs.withColumn(norm, F.regexp_replace(text_or_empty(text_col), SPACE, " "))
    rows = rows.withColumn(digest, F.xxhash64(norm))

    fair = max(2, share_of_a_task(docs, docs.count()) // 2)
    counts = rows.groupBy(digest).count().where(F.col("count") > fair)
    # At most rows / fair of them: two for each shuffle partition of the job.
    frequent = F.broadcast(saved(counts.select(digest, F.ceil(F.col("count") / fair).alias(portion))))
    totals = saved(rows.join(frequent, digest).groupBy(norm)
                   .agg(F.min(id_col).alias(total_id), F.count(F.lit(1)).alias(total_size))
                   .select(F.sha2(norm, 256).alias("text_sha256"), total_id, total_size))

    keys = [lead, digest, portion]
    run = Window.partitionBy(*keys, norm)
    ranked = (
        rows.join(frequent, digest, "left")
        .withColumn(portion, F.coalesce(F.pmod(F.xxhash64(id_col), F.col(portion)), F.lit(0)))
        .withColumn(lead, F.substring(norm, 1, LEAD))
        .repartitionByRange(*keys)
        .withColumn(place, F.row_number().over(run.orderBy(F.col(id_col).asc_nulls_last())))
        .withColumn("keep_id", F.min(id_col).over(run))
        .withColumn("group_size", F.count(F.lit(1)).over(run))
        .withColumn("text_sha256", F.sha2(norm, 256))
    )
    whole = ranked.join(F.broadcast(totals), "text_sha256", "left")
    return (
        whole.withColumn("keep_id", F.when(F.col(total_size).isNull(), F.col("keep_id")).otherwise(F.col(total_id)))
        .withColumn("group_size", F.coalesce(total_size, "group_size"))
        .withColumn("kept", (F.col(place) == 1) & F.col(id_col).eqNullSafe(F.col("keep_id")))
        .select(*docs.columns, *ADDED)
    )


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`mark_duplicates` keeps, with their own columns."""
    aside = {c: free_name(docs, f"own_{c}") for c in docs.columns if c.lower() in ADDED}
    kept = mark_duplicates(docs.withColumnsRenamed(aside), aside.get(id_col, id_col), aside.get(text_col, text_col))
    return kept.where("kept").drop(*ADDED).withColumnsRenamed({new: old for old, new in aside.items()})
