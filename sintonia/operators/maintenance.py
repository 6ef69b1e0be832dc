"""Bulk table maintenance: appends with generated ids, upserts and deletions.

Every operator returns the new contents of the table(s) it changes and leaves its
inputs untouched; :mod:`sintonia.sources.sinks` writes the result to a new path.
Generated ids are dense: ``max(existing id) + position`` where positions 1..n follow
a total order of the new rows.  Positions are computed with range-partitioned slices
(:func:`sintonia.operators.ranking.grouped_row_number`), not on one task, and the
current maximum reaches the rows as a scalar subquery rather than through the
driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sintonia.functions.paths import clock_time
from sintonia.functions.text import utf16_length
from sintonia.operators.joins import join_small
from sintonia.operators.ranking import grouped_row_number
from sintonia.session import checkpoint_root

# Maximum widths, in UTF-16 units, that the monitoring database accepts for online articles.
ONLINE_NEWS_WIDTHS = {"title": 255, "body": 4000, "link": 500, "outlet_label": 255}


def _max_id(table: DataFrame, key: str = "id") -> Column:
    return F.coalesce(table.agg(F.max(key)).scalar(), F.lit(0)).cast("long")


def with_dense_ids(table: DataFrame, rows: DataFrame, order: Sequence[Column], key: str = "id",
                   out_col: str | None = None) -> DataFrame:
    """``rows`` with ``out_col`` (default ``key``) = max(table ``key``) + 1-based position in
    ``order`` (a total order)."""
    numbered = grouped_row_number(rows, [], order, "_pos")
    return numbered.withColumn(out_col or key, _max_id(table, key) + F.col("_pos")).drop("_pos")


def with_new_ids(table: DataFrame, rows: DataFrame, key: str = "id") -> DataFrame:
    """``rows`` with ``key`` numbered on from the highest in ``table``, without gaps, in no particular order.

    Rows are neither sorted nor moved: each keeps its place in its partition, and the sizes of the
    partitions before it, one small row each, are added.
    """
    checkpoint_root(rows.sparkSession)
    at = F.col("_at")
    placed = rows.withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumn("_part", F.shiftright(at, 33)).withColumn("_at", at.bitwiseAND((1 << 33) - 1))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("_part").count().select(
        "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    return placed.join(F.broadcast(before), "_part").withColumn(
        key, _max_id(table, key) + F.col("_before") + at + 1).drop("_at", "_part", "_before")


def append_rows(table: DataFrame, rows: DataFrame, order: Sequence[Column], key: str = "id",
                flag: str | None = "is_deleted") -> DataFrame:
    """Append ``rows`` with new dense ids and a false deletion flag; returns the new table.

    Columns of ``table`` missing from ``rows`` are NULL in the new rows.
    """
    new = with_dense_ids(table, rows, order, key)
    if flag is not None and flag in table.columns:
        new = new.withColumn(flag, F.lit(False))
    new = new.select(*[F.col(c) if c in new.columns else F.lit(None).cast(table.schema[c].dataType).alias(c)
                       for c in table.columns])
    return table.unionByName(new)


def name_key(name: Column) -> Column:
    """Natural key of a name: lower-cased, trailing spaces removed (leading spaces kept)."""
    return F.regexp_replace(F.lower(name), " +$", "")


def append_if_absent(table: DataFrame, rows: DataFrame, key_col: str, seq_col: str, key: str = "id",
                     flag: str | None = "is_deleted") -> DataFrame:
    """Append the rows whose natural key (:func:`name_key` of ``key_col``) is new.

    A key present in the table (deleted rows included) blocks the row; within the
    batch the lowest ``seq_col`` wins.  New ids follow ``seq_col`` order.
    """
    batch = rows.withColumn("_key", name_key(F.col(key_col)))
    existing = table.select(name_key(F.col(key_col)).alias("_key")).where(F.col("_key").isNotNull())
    fresh = batch.join(existing, "_key", "left_anti")
    firsts = fresh.groupBy("_key").agg(F.min(seq_col).alias(seq_col))
    winners = fresh.join(firsts, ["_key", seq_col], "left_semi").drop("_key")
    return append_rows(table, winners, [F.col(seq_col).asc()], key, flag)


def latest_changes(changes: DataFrame, seq_col: str, key: str = "id") -> DataFrame:
    """The highest-``seq_col`` change per key, computed as a partial aggregate."""
    cols = [c for c in changes.columns if c not in (key, seq_col)]
    best = changes.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.max(F.struct(F.col(seq_col), *[F.col(c) for c in cols])).alias("_c"))
    return best.select(key, *[F.col(f"_c.{c}").alias(c) for c in cols])


def update_by_key(table: DataFrame, changes: DataFrame, columns: Sequence[str], seq_col: str,
                  key: str = "id") -> DataFrame:
    """Overwrite ``columns`` by key with the latest change per key, NULLs included.

    Unknown keys change nothing; every table row is kept once.
    """
    latest = latest_changes(changes.select(key, seq_col, *columns), seq_col, key)
    renamed = latest.select(key, F.lit(True).alias("_hit"), *[F.col(c).alias(f"_new_{c}") for c in columns])
    joined = table.join(renamed, key, "left")
    return joined.select(*[
        F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
        for c in table.columns
    ])


def _id_set(ids: DataFrame, key: str) -> DataFrame:
    return ids.select(F.col(ids.columns[0]).alias(key)).where(F.col(key).isNotNull()).distinct()


def soft_delete(table: DataFrame, ids: DataFrame, key: str = "id", flag: str = "is_deleted") -> DataFrame:
    """Set the flag to true for rows whose ``key`` is listed (whatever it was); idempotent."""
    listed = _id_set(ids, key).withColumn("_listed", F.lit(True))
    joined = join_small(table, listed, [key], "left")
    return joined.select(*[
        F.when(F.col("_listed"), F.lit(True)).otherwise(F.col(c)).alias(c) if c == flag else F.col(c)
        for c in table.columns
    ])


def missing_ids(table: DataFrame, ids: DataFrame, key: str = "id") -> DataFrame:
    """Requested ids that no table row has."""
    return _id_set(ids, key).join(table.select(key), key, "left_anti")


def soft_delete_cascade(clients: DataFrame, keywords: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flag the listed clients and every keyword of theirs; nothing else changes."""
    return soft_delete(clients, ids, "id"), soft_delete(keywords, ids, "client_id")


def hard_delete(table: DataFrame, ids: DataFrame, key: str = "id") -> DataFrame:
    """Remove the listed rows outright; unlisted rows keep all values, absent ids are ignored."""
    return join_small(table, _id_set(ids, key), [key], "left_anti")


def check_online_posts(raw: DataFrame) -> DataFrame:
    """Type and width checks of submitted online articles (all fields text).

    Adds ``error`` (the first failing field, NULL when all pass), ``accepted``, typed
    ``outlet_id_v`` and ``published_on_v``, and ``char_count`` (UTF-16 length of
    the body, for accepted posts only).
    """
    outlet_v = F.when(F.col("outlet_id").rlike(r"^-?[0-9]+$"), F.col("outlet_id").try_cast("long"))
    date_v = F.try_to_date(F.col("published_on"), "yyyy-MM-dd")
    date_ok = F.col("published_on").isNull() | (
        date_v.isNotNull() & (F.date_format(date_v, "yyyy-MM-dd") == F.col("published_on")))

    def within(col: str) -> Column:
        return F.col(col).isNull() | (utf16_length(F.col(col)) <= ONLINE_NEWS_WIDTHS[col])

    error = (F.when(F.col("outlet_id").isNotNull() & outlet_v.isNull(), F.lit("outlet_id"))
             .when(~within("title"), F.lit("title"))
             .when(F.col("body").isNull() | ~within("body"), F.lit("body"))
             .when(~within("link"), F.lit("link"))
             .when(~within("outlet_label"), F.lit("outlet_label"))
             .when(~date_ok, F.lit("published_on")))
    checked = raw.withColumn("error", error).withColumn("accepted", F.col("error").isNull())
    return (checked.withColumn("outlet_id_v", outlet_v).withColumn("published_on_v", date_v)
            .withColumn("char_count", F.when(F.col("accepted"), utf16_length(F.col("body")))))


def ingest_online_news(table: DataFrame, raw: DataFrame, now: datetime) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Check posts, append the accepted ones with dense ids and ``uploaded_at = now``.

    Returns (report, new_table, quarantine): one report row per post (post_id,
    accepted, error, char_count), the table with accepted posts appended in post_id
    order, and the rejected posts with their error.
    """
    checked = check_online_posts(raw)
    report = checked.select("post_id", "accepted", "error", F.col("char_count").cast("long"))
    good = checked.where("accepted").select(
        "post_id", F.col("outlet_id_v").alias("outlet_id"), "title", "body", "link", "outlet_label",
        F.col("published_on_v").alias("published_on"),
        F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz").alias("uploaded_at"), F.col("char_count").cast("long"))
    new_rows = with_dense_ids(table, good, [F.col("post_id").asc()]).drop("post_id")
    new_table = table.unionByName(new_rows.select(*table.columns))
    quarantine = checked.where(~F.col("accepted")).select(*raw.columns, "error")
    return report, new_table, quarantine


def register_fragments(table: DataFrame, requests: DataFrame, now: datetime) -> tuple[DataFrame, DataFrame]:
    """Record clip fragments: clock times from hour and minute fields, the run date as
    ``aired_on`` and the run time as ``uploaded_at``, and new dense ids in request order.

    ``requests`` columns: request_id, news_id, slot_id, start_hour, start_minute,
    end_hour, end_minute, description, clip_url.  Returns (registered, new_table).
    """
    stamp = F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz")
    registered = requests.select(
        "request_id", "news_id", "slot_id",
        clock_time(F.col("start_hour"), F.col("start_minute")).alias("start_time"),
        clock_time(F.col("end_hour"), F.col("end_minute")).alias("end_time"),
        "description", F.to_date(stamp).alias("aired_on"), stamp.alias("uploaded_at"), "clip_url",
    )
    rows = with_dense_ids(table, registered, [F.col("request_id").asc()])
    new_rows = rows.select(*[F.col(c) if c in rows.columns else F.lit(None).cast(table.schema[c].dataType).alias(c)
                             for c in table.columns])
    return registered, table.unionByName(new_rows)


def append_with_children(parent: DataFrame, rows: DataFrame, order: Sequence[Column],
                         children: dict[str, tuple[DataFrame, dict[str, Column]]],
                         key: str = "id") -> tuple[DataFrame, DataFrame, dict[str, DataFrame]]:
    """Insert parents with dense ids and hand each new id to child rows.

    ``rows`` holds one row per new parent with the parent's columns plus whatever the
    children need.  ``children`` maps a child name to (child table, column map), where
    the column map builds each child column from ``rows`` columns and ``new_id``.
    Returns (numbered rows with ``new_id``, new parent table, new child tables).
    """
    numbered = with_dense_ids(parent, rows, order, key, out_col="new_id")
    parent_rows = numbered.select(*[
        F.col("new_id").alias(c) if c == key else
        (F.lit(False).alias(c) if c == "is_deleted" else
         (F.col(c) if c in numbered.columns else F.lit(None).cast(parent.schema[c].dataType).alias(c)))
        for c in parent.columns
    ])
    new_children = {}
    for name, (table, mapping) in children.items():
        child_rows = numbered.select(*[mapping[c].cast(table.schema[c].dataType).alias(c) if c in mapping
                                       else F.lit(None).cast(table.schema[c].dataType).alias(c)
                                       for c in table.columns])
        new_children[name] = table.unionByName(child_rows)
    return numbered, parent.unionByName(parent_rows), new_children


def duplicate_clients(clients: DataFrame) -> DataFrame:
    """Active accounts whose name an active account with a lower id has, too: client_id, kept_id (the lowest).

    Case and trailing spaces don't matter. Accounts without a name have no duplicates.
    """
    named = clients.where(F.col("is_deleted") == F.lit(False)).select(
        F.col("id").alias("client_id"), F.rtrim(F.lower("name")).alias("_name")).where("_name != ''")
    firsts = named.groupBy("_name").agg(F.min("client_id").alias("kept_id"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return join_small(named, firsts.drop("_n"), ["_name"]).where("client_id != kept_id").select("client_id", "kept_id")


def relinked(table: DataFrame, merged: DataFrame, key: str = "client_id") -> DataFrame:
    """``table`` with the ``kept_id`` of ``merged`` accounts in place of their own."""
    joined = join_small(table, merged.select(F.col("client_id").alias(key), "kept_id"), [key], "left")
    return joined.select(*(F.coalesce("kept_id", c).alias(c) if c == key else F.col(c) for c in table.columns))
