"""Data-quality and coverage reports over the transcribed stories."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sintonia.config import DEFAULT, Tuning
from sintonia.operators.joins import join_small, skew_join
from sintonia.operators.matching import keyword_hits
from sintonia.session import checkpoint_root


# Columns that refer to the id of another table: table, column, parent.
REFERENCES = (
    ("radio_news", "outlet_id", "outlets"),
    ("radio_news", "slot_id", "programs"),
    ("programs", "outlet_id", "outlets"),
    ("rates", "outlet_id", "outlets"),
    ("rates", "program_id", "programs"),
    ("audiences", "program_id", "programs"),
    ("online_news", "outlet_id", "outlets"),
    ("client_news", "client_id", "client_accounts"),
    ("client_news", "news_id", "radio_news"),
    ("user_clients", "client_id", "client_accounts"),
    ("keywords", "client_id", "client_accounts"),
    ("alerts", "news_id", "radio_news"),
)


def content_key(title: F.Column, body: F.Column) -> F.Column:
    """SHA-256 of a story's title and body, NULLs distinguished from empty text."""
    def part(c: F.Column) -> F.Column:
        return F.when(c.isNull(), F.lit("N")).otherwise(F.concat(F.lit("T"), c))
    return F.sha2(F.concat_ws("\u0000", part(title), part(body)), 256)


def redelivered_stories(radio_news: DataFrame, tuning: Tuning = DEFAULT) -> DataFrame:
    """Stories whose title and body repeat an earlier (lower-id) story with a body.

    Columns: id, first_id (lowest id with that content), copies (stories sharing the
    content), outlet_id.  Content is compared through a SHA-256 key, so bodies never
    cross the network; the per-content groups are partial aggregates, and the join back
    splits a content repeated by a large share of the stories over several tasks.
    """
    keyed = radio_news.where(F.col("body").isNotNull()).select(
        "id", "outlet_id", content_key(F.col("title"), F.col("body")).alias("_key"))
    # Read three times below: written once, so that bodies are read and hashed once.
    checkpoint_root(radio_news.sparkSession)
    keyed = keyed.checkpoint()
    groups = keyed.groupBy("_key").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies")) \
        .where(F.col("copies") > 1)
    joined = skew_join(keyed, groups, ["_key"], "inner", tuning, salt_cols=["id"])
    return joined.where(F.col("id") != F.col("first_id")).select("id", "first_id", "copies", "outlet_id")


def outlet_daily_volume(radio_news: DataFrame, outlets: DataFrame, tuning: Tuning = DEFAULT) -> DataFrame:
    """Stories and aired seconds per outlet and air date (NULL outlet or date as own groups)."""
    per_day = radio_news.groupBy("outlet_id", F.to_date("aired_at").alias("aired_on")).agg(
        F.count(F.lit(1)).alias("stories"), F.sum("duration").alias("seconds"))
    names = outlets.select(F.col("id").alias("outlet_id"), F.col("name").alias("outlet_name"))
    return join_small(per_day, names, ["outlet_id"], "left", tuning).select(
        "outlet_id", "outlet_name", "aired_on", "stories", "seconds")


def upload_lag_by_outlet(radio_news: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per outlet: stories with both times, how many were uploaded more than
    ``late_after_hours`` after airing, and the largest lag in seconds."""
    # Wall-clock difference of the stored (zone-less) times, whatever the session zone.
    lag = F.timestamp_diff("MICROSECOND", F.col("aired_at"), F.col("uploaded_at")) / 1_000_000
    timed = radio_news.where(F.col("aired_at").isNotNull() & F.col("uploaded_at").isNotNull()) \
        .select("outlet_id", lag.alias("lag_s"))
    return timed.groupBy("outlet_id").agg(
        F.count(F.lit(1)).alias("stories"),
        F.sum(F.when(F.col("lag_s") > late_after_hours * 3600, 1).otherwise(0)).cast("long").alias("late"),
        F.max("lag_s").cast("double").alias("max_lag_s"),
    )


def keyword_activity(client_news: DataFrame, radio_news: DataFrame, keywords: DataFrame,
                     tuning: Tuning = DEFAULT) -> DataFrame:
    """Per keyword row: stories it matched within its client's assignments and the first and
    last airing among them, so terms that stopped matching can be retired.  Keywords
    that never match keep zero and NULL times."""
    hits = keyword_hits(client_news, radio_news, keywords, tuning=tuning, story_cols=["aired_at"])
    per_kw = hits.groupBy("keyword_id").agg(
        F.count(F.lit(1)).alias("matched_stories"), F.min("aired_at").alias("first_aired"),
        F.max("aired_at").alias("last_aired"))
    base = keywords.select(F.col("id").alias("keyword_id"), "client_id", "term", "is_deleted")
    return base.join(per_kw, "keyword_id", "left").select(
        "keyword_id", "client_id", "term", "is_deleted",
        F.coalesce("matched_stories", F.lit(0)).cast("long").alias("matched_stories"), "first_aired", "last_aired")


def alert_lag_by_outlet(alerts: DataFrame, radio_news: DataFrame, outlets: DataFrame,
                        late_after_minutes: int = 60, tuning: Tuning = DEFAULT) -> DataFrame:
    """Per story outlet: alerts whose story and both times are known, how many were raised
    more than ``late_after_minutes`` after the story aired, and the largest lag in seconds
    (negative lags, alerts raised before airing, are kept as they are)."""
    stories = radio_news.select(F.col("id").alias("news_id"), "outlet_id", "aired_at")
    rows = alerts.where(F.col("news_id").isNotNull() & F.col("raised_at").isNotNull()).select(
        "news_id", "raised_at").join(stories.where(F.col("aired_at").isNotNull()), "news_id")
    lag = F.timestamp_diff("MICROSECOND", F.col("aired_at"), F.col("raised_at")) / 1_000_000
    per = rows.select("outlet_id", lag.alias("lag_s")).groupBy("outlet_id").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.sum(F.when(F.col("lag_s") > late_after_minutes * 60, 1).otherwise(0)).cast("long").alias("late"),
        F.max("lag_s").cast("double").alias("max_lag_s"))
    names = outlets.select(F.col("id").alias("outlet_id"), F.col("name").alias("outlet_name"))
    return join_small(per, names, ["outlet_id"], "left", tuning).select(
        "outlet_id", "outlet_name", "alerts", "late", "max_lag_s")


def alert_first_lag(alerts: DataFrame, radio_news: DataFrame) -> DataFrame:
    """Per story with at least one timed alert: the first alert (earliest ``raised_at``,
    lowest id on ties), its keyword, and the seconds from airing to it (NULL when the
    story's airing time is unknown).  The first alert is a min over a struct, a partial
    aggregate, so a story alerted thousands of times is not a hot task."""
    first = alerts.where(F.col("news_id").isNotNull() & F.col("raised_at").isNotNull()).groupBy("news_id").agg(
        F.min(F.struct("raised_at", "id", "keyword")).alias("f"), F.count(F.lit(1)).alias("alerts"))
    stories = radio_news.select(F.col("id").alias("news_id"), "outlet_id", "aired_at")
    rows = first.join(stories, "news_id")
    return rows.select(
        "news_id", "outlet_id", "aired_at", F.col("f.raised_at").alias("first_raised_at"),
        F.col("f.id").alias("first_alert_id"), F.col("f.keyword").alias("keyword"), "alerts",
        (F.timestamp_diff("MICROSECOND", F.col("aired_at"), F.col("f.raised_at")) / 1_000_000).alias("lag_s"))


def broken_links(tables: Mapping[str, DataFrame], references: tuple = REFERENCES) -> DataFrame:
    """For each reference, its rows, those that are NULL, those that lead nowhere, and the distinct ids missing.

    Every table is read once. Each column is reduced to its distinct values and their counts before these
    meet the parents' ids, all references in one join, so a value that many rows share is one row there.
    """
    keys = ["table_name", "column_name", "parent"]

    def referring(table: str) -> DataFrame:
        values = F.array(*(F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.lit(p).alias("parent"),
                                    F.col(c).alias("value")) for t, c, p in references if t == table))
        return tables[table].select(F.inline(values))

    def union(parts: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, parts)

    values = union([referring(t) for t in dict.fromkeys(r[0] for r in references)]).groupBy(*keys, "value").agg(
        F.count(F.lit(1)).alias("n"))
    ids = union([tables[p].select(F.lit(p).alias("parent"), F.col("id").alias("value"))
                 for p in dict.fromkeys(r[2] for r in references)]).distinct().withColumn("known", F.lit(True))
    orphan = F.col("value").isNotNull() & F.col("known").isNull()
    counts = values.join(ids, ["parent", "value"], "left").groupBy(*keys).agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_count"),
        F.sum(F.when(orphan, F.col("n"))).alias("orphan_count"), F.count_if(orphan).alias("missing_ids"))
    every = values.sparkSession.createDataFrame(list(references), ", ".join(f"{k} string" for k in keys))
    return every.join(counts, keys, "left").na.fill(0).select(
        *keys, "row_count", "null_count", "orphan_count", "missing_ids")
