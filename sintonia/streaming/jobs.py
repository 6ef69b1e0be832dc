"""Incremental jobs: keep keyword hits, feed totals and latest alerts current as data arrives.

All three read an arriving table as a Structured Streaming source (for example
``spark.readStream.schema(SCHEMAS["radio_news"]).parquet(folder)``) and keep their
progress in a checkpoint folder, so a stopped query resumes where it left off:

* :func:`start_keyword_hits` is a stream-static join appended to a Parquet file
  sink.  The file sink commits each micro-batch exactly once through its metadata
  log, so restarts neither lose nor repeat hits.
* :func:`start_live_hits` is for tables that all keep growing: it matches arriving
  stories with the assignments known by then, and arriving assignments with the
  stories known by then, so a hit is found whichever of the two comes last.
* :func:`start_alert_latest` keeps one state row per keyword (the max over a struct
  led by the alert id) in the state store; every micro-batch merges the keywords it
  changed into a new version of the current table.
* :func:`start_feed_totals` computes each micro-batch's per-user increments with
  ordinary batch operators inside ``foreachBatch`` and adds them to a folder named by
  the batch id; of a batch that ran twice, one row per user counts.  Story ids are unique, so the
  (client, story) routes of different batches never overlap and the sums of
  increments are exact.  :func:`read_feed_totals` adds users with no match.

A static side (assignments without repeats, prepared keywords) is written once
when a query starts, beside its checkpoint, so each micro-batch scans it instead of
re-deduplicating the whole assignment table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sintonia.config import DEFAULT, Tuning
from sintonia.operators.feed import feed_users, user_totals
from sintonia.operators.joins import fits_broadcast, join_small, skew_join
from sintonia.operators.matching import (
    assignments, keyword_hits, match_keywords, story_matches, term_groups,
)
from sintonia.sources.sinks import write_table
from sintonia.sources.buckets import edit_keyed
from sintonia.sources.versions import drop_version, read_version, write_version

HIT = "client_id long, news_id long, keyword_id long, term string"
MATCH = "client_id long, news_id long, n_keywords long"
LATEST = "keyword string, id long, news_id long, raised_at timestamp_ntz"


def _match() -> Column:
    """The LIKE test between prepared story text and prepared keyword columns."""
    return story_matches(F.col("title_l"), F.col("body_l"), F.col("term_l"), F.col("term_re"),
                         F.col("term_plain"))


def static_match_inputs(spark: SparkSession, client_news: DataFrame, keywords: DataFrame,
                        folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the de-duplicated assignments and the prepared keywords once, to ``folder``.

    Every micro-batch then scans these written tables instead of re-reading,
    re-shuffling and re-deduplicating the full assignment table.
    """
    pairs = write_table(assignments(client_news).dropDuplicates(), f"{folder}/assignments")
    kw = write_table(match_keywords(keywords), f"{folder}/keywords")
    return pairs, kw


def stream_hits(stories: DataFrame, client_news: DataFrame, keywords: DataFrame,
                tuning: Tuning = DEFAULT, keywords_fit: bool | None = None,
                prepared: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Keyword hits of arriving stories (streaming or batch): client_id, news_id, keyword_id, term.

    Assignments and keywords are static; repeated assignment rows are removed on the
    static side, so each hit is produced once per story.  ``keywords_fit`` passes a
    broadcast decision already taken for the keyword table (probed here otherwise), and
    ``prepared`` the outputs of :func:`static_match_inputs`.
    """
    texts = stories.select(F.col("id").alias("news_id"), F.lower("title").alias("title_l"),
                           F.lower("body").alias("body_l"))
    if prepared is None:
        pairs, kw = assignments(client_news).dropDuplicates(), match_keywords(keywords)
    else:
        pairs, kw = prepared
    if keywords_fit is None:
        keywords_fit = fits_broadcast(kw, tuning)
    if keywords_fit:
        # Every micro-batch plans this join anew: a copy of the assignments for all tasks would
        # pass through the driver each time.
        cand = texts.join(pairs.hint("shuffle_hash"), "news_id")
        hits = cand.join(F.broadcast(kw), (F.col("client_id") == F.col("k_client_id")) & _match(), "inner")
    else:  # groups of terms meet the assignments first, so that no transcript moves by client
        cand = skew_join(pairs, term_groups(kw, tuning), ["client_id"], "inner", tuning, salt_cols=["news_id"])
        hits = texts.join(cand, "news_id").select("client_id", "news_id", "title_l", "body_l",
                                                  F.inline("terms")).where(_match())
    return hits.select("client_id", "news_id", "keyword_id", "term")


def start_keyword_hits(stories: DataFrame, client_news: DataFrame, keywords: DataFrame, output_path: str,
                       checkpoint_path: str, available_now: bool = True,
                       tuning: Tuning = DEFAULT) -> StreamingQuery:
    """Append the hits of arriving stories to a Parquet table at ``output_path``.

    Assignments and keywords stay as they are when the query starts; see
    :func:`start_live_hits` for tables that grow meanwhile.
    """
    spark = stories.sparkSession
    prepared = static_match_inputs(spark, client_news, keywords, f"{checkpoint_path}-static-{uuid.uuid4().hex}")
    hits = stream_hits(stories, client_news, keywords, tuning, prepared=prepared)
    writer = (hits.writeStream.format("parquet")
              .option("checkpointLocation", checkpoint_path).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(output_path)


def start_live_hits(stories: DataFrame, client_news: DataFrame, read_stories: Callable[[], DataFrame],
                    read_assignments: Callable[[], DataFrame], read_keywords: Callable[[], DataFrame],
                    output_path: str, checkpoint_path: str, available_now: bool = True,
                    tuning: Tuning = DEFAULT) -> list[StreamingQuery]:
    """Append hits as stories and assignments arrive, in either order.

    ``stories`` and ``client_news`` are streams over the tables that the functions return
    as they are at the time of the call.  Each micro-batch calls them again.  A pair that
    both queries see is written by both; :func:`read_live_hits` returns it once.  Keywords
    apply to what arrives after them.
    """
    def of_stories(batch: DataFrame) -> DataFrame:
        return keyword_hits(read_assignments(), batch, read_keywords(), tuning=tuning)

    def of_assignments(batch: DataFrame) -> DataFrame:
        ids = assignments(batch).select(F.col("news_id").alias("id")).distinct()
        assigned = join_small(read_stories(), ids, ["id"], "left_semi", tuning)
        return keyword_hits(batch, assigned, read_keywords(), tuning=tuning)

    def start(stream: DataFrame, name: str, hits: Callable[[DataFrame], DataFrame]) -> StreamingQuery:
        def write_hits(batch: DataFrame, batch_id: int) -> None:
            hits(batch).select("client_id", "news_id", "keyword_id", "term").write.mode("append").parquet(output_path)

        writer = stream.writeStream.option("checkpointLocation", f"{checkpoint_path}/{name}").foreachBatch(write_hits)
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    return [start(stories, "stories", of_stories), start(client_news, "assignments", of_assignments)]


def read_live_hits(spark: SparkSession, output_path: str) -> DataFrame:
    """Every hit written by :func:`start_live_hits` so far, once."""
    return spark.read.schema(HIT).parquet(output_path).distinct()


def _latest(alerts: DataFrame) -> DataFrame:
    best = alerts.groupBy("keyword").agg(F.max(F.struct("id", "news_id", "raised_at")).alias("b"))
    return best.select("keyword", "b.*")


def start_alert_latest(alerts: DataFrame, output_path: str, checkpoint_path: str,
                       available_now: bool = True) -> StreamingQuery:
    """Keep the highest-id alert per exact keyword (NULL keywords one group) while alerts arrive.

    Late alerts (with an earlier ``raised_at``) count like any other: ids decide.  The
    table at ``output_path`` has one row per keyword; each micro-batch writes its next
    version.  Of the versions of this run, the last two stay, for readers still at work.
    """
    spark, written = alerts.sparkSession, []

    def merge(batch: DataFrame, batch_id: int) -> None:
        current = read_version(spark, output_path, LATEST)
        written.append(write_version(_latest(current.unionByName(batch)), output_path))
        if len(written) > 2:
            drop_version(spark, output_path, written.pop(0))

    writer = (_latest(alerts).writeStream.outputMode("update").option("checkpointLocation", checkpoint_path)
              .foreachBatch(merge))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_alert_latest(spark: SparkSession, output_path: str) -> DataFrame:
    """The current latest alert per keyword."""
    return read_version(spark, output_path, LATEST)


def feed_increments(stories: DataFrame, user_clients: DataFrame, client_news: DataFrame, keywords: DataFrame,
                    tuning: Tuning = DEFAULT, keywords_fit: bool | None = None,
                    prepared: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Per user, matched routes and distinct matched stories among ``stories`` (a batch)."""
    hits = stream_hits(stories, client_news, keywords, tuning, keywords_fit, prepared)
    pairs = hits.select("client_id", "news_id").dropDuplicates()
    return user_totals(pairs, user_clients).select("user_id", F.col("total").cast("long").alias("total"), "distinct_total")


def start_feed_totals(stories: DataFrame, user_clients: DataFrame, client_news: DataFrame, keywords: DataFrame,
                      output_path: str, checkpoint_path: str, available_now: bool = True,
                      tuning: Tuning = DEFAULT) -> StreamingQuery:
    """Write each micro-batch's per-user feed increments to ``output_path/batch=<id>``.

    The static tables are written and probed once when the query starts, not in
    every micro-batch.
    """
    spark = stories.sparkSession
    prepared = static_match_inputs(spark, client_news, keywords, f"{checkpoint_path}-static-{uuid.uuid4().hex}")
    keywords_fit = fits_broadcast(prepared[1], tuning)

    def write_increments(batch: DataFrame, batch_id: int) -> None:
        inc = feed_increments(batch, user_clients, client_news, keywords, tuning, keywords_fit, prepared)
        inc.write.mode("append").parquet(f"{output_path}/batch={batch_id}")

    writer = (stories.writeStream.option("checkpointLocation", checkpoint_path)
              .foreachBatch(write_increments))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_feed_totals(spark: SparkSession, output_path: str, user_clients: DataFrame,
                     size: int = 20) -> DataFrame:
    """Current totals per user of the link table: increments summed, zeros for the rest."""
    inc = spark.read.schema("user_id long, total long, distinct_total long, batch long").parquet(output_path)
    # A batch that was interrupted and ran again has left its rows twice.
    once = inc.groupBy("user_id", "batch").agg(F.max(F.struct("total", "distinct_total")).alias("b"))
    sums = once.groupBy("user_id").agg(F.sum("b.total").alias("total"), F.sum("b.distinct_total").alias("distinct_total"))
    total = F.coalesce(F.col("total"), F.lit(0)).cast("long")
    return feed_users(user_clients).join(sums, "user_id", "left").select(
        "user_id", total.alias("total"),
        F.coalesce(F.col("distinct_total"), F.lit(0)).cast("long").alias("distinct_total"),
        F.ceil(total / F.lit(size)).cast("long").alias("pages"))


def merge_matched_assignments(stored: DataFrame, new_matches: DataFrame) -> DataFrame:
    """Upsert ``new_matches`` (client_id, news_id, n_keywords) into ``stored`` by
    (client_id, news_id): matching keys take the new row, other stored rows stay.
    Merging the same batch twice gives the same table."""
    keep = stored.join(new_matches.select("client_id", "news_id"), ["client_id", "news_id"], "left_anti")
    return keep.unionByName(new_matches.select("client_id", "news_id", "n_keywords"))


def merge_stored_matches(spark: SparkSession, path: str, new_matches: DataFrame) -> int:
    """:func:`merge_matched_assignments` into a table that :func:`sintonia.sources.buckets.create_keyed` wrote by
    client_id and news_id.  Only buckets with new matches are read and rewritten; returns their number."""
    return edit_keyed(spark, path, MATCH, ["client_id", "news_id"], new_matches,
                      lambda stored: merge_matched_assignments(stored, new_matches))


__all__ = [
    "static_match_inputs", "stream_hits", "start_keyword_hits", "start_live_hits",
    "read_live_hits", "start_alert_latest", "read_alert_latest", "feed_increments",
    "start_feed_totals", "read_feed_totals", "merge_matched_assignments",
    "merge_stored_matches",
]
