"""Repeated lines, also with one character more, less or different.

Lines within one edit of each other become equal when one character is deleted from either or
both. So a line emits all its deletions as hashed keys, and lines that meet at a key are
neighbours: a deletion at the same place means one differing character, and a key that is
another line as it stands means one character more. Only minimums are taken at a key, so the
earliest line is found without a row for each pair, and the result is verified by edit
distance.

A key for each character of a corpus would be far larger than the corpus. But a single edit
leaves a line as it was before and after some short segment. Each line therefore first emits
one hash per segment, of everything but the segment. Only lines that share such a hash can be
neighbours, and they only need deletions within that segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sintonia.llm.frames import WORD, dealt, saved, text_or_empty
from sintonia.operators.joins import join_small


def segments(lines: DataFrame) -> DataFrame:
    """``lines`` with a row for each segment of ``line``: ``rest``, a hash of the line without
    it, and ``middle``, the segment.

    A line of n characters is cut as one of n and as one of n - 1, since a neighbour may be one
    character shorter: the cuts then fall alike in both. Longer lines have more segments.
    """
    cut = (lines.withColumn("n", F.length("line"))
           .withColumn("size", F.explode(F.array("n", F.col("n") - 1)))
           .withColumn("count", F.greatest(F.lit(4), F.ceil(F.sqrt(F.col("size").cast("double")) / 4)).cast("int"))
           .withColumn("k", F.explode(F.sequence(F.lit(0), F.col("count") - 1)))
           .withColumn("start", F.floor(F.col("size").cast("long") * F.col("k") / F.col("count")).cast("int"))
           .withColumn("stop", F.floor(F.col("size").cast("long") * (F.col("k") + 1) / F.col("count")).cast("int")
                       + F.col("n") - F.col("size")))
    rest = F.xxhash64("size", "k", F.substring("line", F.lit(1), F.col("start")),
                      F.substring(F.col("line"), F.col("stop") + 1, F.col("n") - F.col("stop")))
    middle = F.substring(F.col("line"), F.col("start") + 1, F.col("stop") - F.col("start"))
    return cut.withColumn("rest", rest).withColumn("middle", middle).drop("n", "size", "count", "k", "start", "stop")


def _near(lines: DataFrame) -> DataFrame:
    """``line_id`` and ``near``, the place of the earliest line within one edit of it, if that
    is earlier than the line's own."""
    rests = segments(lines.select("short_id", "line")).select("short_id", "rest")
    shared = saved(rests.groupBy("rest").agg(F.min("short_id").alias("low"), F.max("short_id").alias("high"))
                   .where("low != high").select("rest"))
    close = saved(rests.join(shared, "rest", "left_semi").select("short_id").distinct())
    texts = saved(join_small(lines, close, ["short_id"], "left_semi").groupBy("line_id", "line")
                  .agg(F.min("place").alias("place")))

    cut = segments(dealt(texts, "line_id")).drop("line").join(shared, "rest", "left_semi")
    without = F.transform(F.sequence(F.lit(0), F.length("middle")), lambda i: F.struct(
        F.when(i == 0, F.col("middle")).otherwise(F.concat(
            F.substring("middle", F.lit(1), i - 1), F.substring(F.col("middle"), i + 1, F.length("middle")))).alias("left"),
        i.alias("gone")))
    keys = (cut.select("line_id", "place", "rest", F.inline(without))
            .select("line_id", "place", F.xxhash64("rest", "left").alias("key"), "gone"))
    # The earliest line at each key, by the place of the deletion (0: the line as it stands).
    first = keys.groupBy("key", "gone").agg(F.min("place").alias("same"), F.count(F.lit(1)).alias("n"))
    either = first.groupBy("key").agg(F.min(F.when(F.col("gone") == 0, F.col("same"))).alias("whole"),
                                      F.min("same").alias("any"), F.sum("n").alias("n")).where("n > 1").drop("n")
    met = keys.join(either, "key").join(first.where("n > 1").drop("n"), ["key", "gone"], "left")
    best = F.when(F.col("gone") == 0, F.col("any")).otherwise(F.least("same", "whole"))
    found = met.groupBy("line_id").agg(F.min(best).alias("near"))
    earlier = texts.select(F.col("place").alias("near"), F.col("line").alias("other"))
    return (found.join(texts, "line_id").where(F.col("near") < F.col("place")).join(earlier, "near")
            .where(F.levenshtein("line", "other", 1) >= 0).select("line_id", "near"))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shortest: int = 1) -> DataFrame:
    """Every line that repeats an earlier one, exactly or but for one edit.

    Returns the id, ``line_no`` (from 0), and where the earliest such line stands: ``keep_id``
    and ``keep_line_no``. Earlier means a smaller id, or further up in the same document; a
    NULL id comes first. Lines end at ``\\n``, and blank ones don't count. Lines under ``shortest``
    characters only count if they repeat exactly. A line counts as a repeat also if the one
    before it is itself removed. Rows that share an id count as one document, and equal lines at
    one place as one.
    """
    lines = (docs.select(F.col(id_col).alias("doc"), F.posexplode(F.split(text_or_empty(text_col), "\n")).alias("no", "line"))
             .where(F.col("line").rlike(WORD))
             .select(F.struct("doc", "no").alias("place"), "line", F.xxhash64("line").alias("short_id"),
                     F.unhex(F.md5("line")).alias("line_id")))
    firsts = lines.groupBy("line_id").agg(F.min("place").alias("first"))
    earliest = firsts.join(saved(_near(lines.where(F.length("line") >= shortest))), "line_id", "left").select(
        "line_id", F.least("first", "near").alias("keep"))
    return (lines.select("line_id", "place").join(earliest, "line_id").where("place != keep")
            .select(F.col("place.doc").alias(id_col), F.col("place.no").alias("line_no"),
                    F.col("keep.doc").alias("keep_id"), F.col("keep.no").alias("keep_line_no")).distinct())


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        shortest: int = 1) -> DataFrame:
    """``docs`` with their :func:`repeated_lines` taken out of the text; NULL texts stay NULL."""
    gone = repeated_lines(docs, id_col, text_col, shortest).groupBy(F.col(id_col).alias("r_id")).agg(
        F.collect_set("line_no").alias("r_gone"))
    kept = F.array_join(F.transform(F.filter(F.transform(F.split(text_col, "\n"), lambda line, i: F.struct(
        line.alias("line"), i.alias("i"))), lambda x: ~F.array_contains("r_gone", x["i"])), lambda x: x["line"]), "\n")
    joined = docs.join(gone, docs[id_col].eqNullSafe(gone["r_id"]), "left")
    return joined.select(*(F.when(F.col("r_gone").isNull(), docs[c]).otherwise(kept).alias(c) if c == text_col
                           else docs[c] for c in docs.columns))
