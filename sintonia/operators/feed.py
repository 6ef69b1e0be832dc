"""Per-user keyword feeds: totals, ranked pages and the rendered first page.

A user's feed is every distinct story matched through any of the user's clients,
newest first (``aired_at`` descending with NULLs last, then ``news_id``
descending as the tie-break), in pages of 20.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sintonia.config import DEFAULT, Tuning
from sintonia.functions.text import format_es, highlight, snippet
from sintonia.operators.joins import fits_broadcast, join_small
from sintonia.operators.matching import (
    client_sets, fan_out_to_users, feed_stories, matched_pairs, members_reached, user_links, with_earlier_clients,
)
from sintonia.operators.partitioning import shuffle_tasks
from sintonia.operators.ranking import top_ranks
from sintonia.session import checkpoint_root

FEED_PAGE_SIZE = 20
#: Feed rows ranked by one task, which sorts them in memory.
ROWS_PER_SLICE = 4_000_000


def feed_order() -> list:
    """Newest first: aired_at descending with NULLs last, then news_id descending."""
    return [F.col("aired_at").desc_nulls_last(), F.col("news_id").desc()]


def check_page(page: int) -> None:
    if page < 1:
        raise ValueError(f"page numbers start at 1, got {page}")


def feed_users(user_clients: DataFrame) -> DataFrame:
    """Every distinct non-NULL user id of the link table."""
    return user_clients.where(F.col("user_id").isNotNull()).select("user_id").distinct()


def user_totals(pairs: DataFrame, user_clients: DataFrame) -> DataFrame:
    """``total`` routes and ``distinct_total`` stories of each user whom a matched (client_id, news_id) pair reaches."""
    checkpoint_root(pairs.sparkSession)
    stories, _ = client_sets(pairs.select("client_id", "news_id"), "news_id")
    feeds, readers = client_sets(user_links(user_clients), "user_id")
    counts = members_reached(feeds, stories.checkpoint())
    return readers.join(counts, "set_id").select("user_id", F.col("routes").alias("total"),
                                                 F.col("reached").alias("distinct_total"))


def feed_totals(user_clients: DataFrame, client_news: DataFrame, radio_news: DataFrame,
                keywords: DataFrame, size: int = FEED_PAGE_SIZE, tuning: Tuning = DEFAULT,
                pairs: DataFrame | None = None) -> DataFrame:
    """Per user: ``total`` matched (client, story) routes, ``distinct_total`` matched stories and
    ``pages`` = ceil(total / size); zeros for users with nothing matched.  ``pairs``: an
    optional precomputed ``matched_pairs`` table."""
    if pairs is None:
        pairs = matched_pairs(client_news, radio_news, keywords, tuning=tuning)
    per_user = user_totals(pairs, user_clients)
    out = feed_users(user_clients).join(per_user, "user_id", "left")
    total = F.coalesce(F.col("total"), F.lit(0)).cast("long")
    return out.select(
        "user_id",
        total.alias("total"),
        F.coalesce(F.col("distinct_total"), F.lit(0)).cast("long").alias("distinct_total"),
        F.ceil(total / F.lit(size)).cast("long").alias("pages"),
    )


def feed_page(user_clients: DataFrame, client_news: DataFrame, radio_news: DataFrame,
              keywords: DataFrame, page: int = 1, size: int = FEED_PAGE_SIZE,
              tuning: Tuning = DEFAULT, pairs: DataFrame | None = None) -> DataFrame:
    """Ranks ``(page-1)*size+1 .. page*size`` of every user's feed.

    Columns: user_id, rank, news_id, aired_at.  A story among a user's newest ``n`` is
    among the newest ``n`` of each client that leads to it, so only that many stories of a
    client go to its users.
    """
    check_page(page)
    lo, hi = (page - 1) * size + 1, page * size
    if pairs is None:
        pairs = matched_pairs(client_news, radio_news, keywords, tuning=tuning)
    newest = top_ranks(pairs.select("client_id", "news_id", "aired_at"), ["client_id"], feed_order(), 1, hi).drop("rank")
    matches = fan_out_to_users(newest, user_clients, tuning).select("user_id", "news_id", "aired_at").dropDuplicates(
        ["user_id", "news_id"])
    return top_ranks(matches, ["user_id"], feed_order(), lo, hi).select(
        "user_id", "rank", "news_id", "aired_at")


def ranked_feed(user_clients: DataFrame, client_news: DataFrame, radio_news: DataFrame,
                keywords: DataFrame, size: int = FEED_PAGE_SIZE, tuning: Tuning = DEFAULT,
                pairs: DataFrame | None = None) -> DataFrame:
    """Every user's whole ranked feed: user_id, news_id, rank, page.

    Users who follow the same clients share one ranking.  Stories are cut into slices of
    the feed order, and each slice is a task of its own: it ranks its stories in every feed,
    counting on from the slices before.  Only stories and these counts are shuffled, not the
    rows of each user, which are made last.
    """
    if pairs is None:
        pairs = matched_pairs(client_news, radio_news, keywords, tuning=tuning)
    spark = pairs.sparkSession
    checkpoint_root(spark)
    feeds, readers = client_sets(user_links(user_clients), "user_id")
    stories = with_earlier_clients(pairs).checkpoint()
    follows = feeds.select(F.explode("clients").alias("client_id")).groupBy("client_id").count()
    rows = stories.groupBy("client_id").agg(F.count(F.lit(1)).alias("n")).join(follows, "client_id").agg(
        F.sum(F.col("n") * F.col("count"))).first()[0] or 0
    slices = max(shuffle_tasks(spark), math.ceil(rows / ROWS_PER_SLICE))
    # Spark samples range bounds afresh for every exchange: a checkpoint holds the slices in place.
    cut = stories.repartitionByRange(slices, *feed_order()).withColumn("_slice", F.spark_partition_id()).checkpoint()
    sliced = feed_stories(cut.repartitionById(slices, F.col("_slice")), feeds, tuning)
    before = Window.partitionBy("set_id").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sliced.groupBy("_slice", "set_id").agg(F.count(F.lit(1)).alias("_n")).select(
        "_slice", "set_id", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_slice", "set_id").orderBy(*feed_order()))
    ranked = sliced.withColumn("_place", place).join(
        offsets.repartitionById(slices, F.col("_slice")), ["_slice", "set_id"]).select(
        "set_id", "news_id", (F.col("_place") + F.col("_before")).cast("int").alias("rank"))
    return join_small(ranked, readers, ["set_id"], "inner", tuning, bound=user_clients).select(
        "user_id", "news_id", "rank", F.ceil(F.col("rank") / F.lit(size)).cast("int").alias("page"))


def primary_client(user_clients: DataFrame) -> DataFrame:
    """The one client per user whose keywords highlight the feed: the smallest linked id."""
    return (user_clients.where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.min("client_id").alias("client_id")))


def keyword_lists(keywords: DataFrame) -> DataFrame:
    """Each client's terms ordered by keyword id, deleted, repeated and NULL terms kept."""
    return (
        keywords.where(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(F.array_sort(F.collect_list(F.struct(F.col("id"), F.col("term")))).alias("_kw"))
        .select("client_id", F.transform("_kw", lambda s: s["term"]).alias("terms"))
    )


def render_feed(page_rows: DataFrame, user_clients: DataFrame, radio_news: DataFrame,
                outlets: DataFrame, keywords: DataFrame, tuning: Tuning = DEFAULT) -> DataFrame:
    """Adds title, outlet name, Spanish date label and highlighted snippet to feed rows.

    Text is joined back only for the page's rows (late materialisation), and the
    snippet is cut before highlighting, so markup never counts towards its length.
    Users highlighted for the same client see a story alike, so it is rendered once for
    all of them, and a client's keyword list isn't copied to each of its users.
    """
    rows = page_rows.join(primary_client(user_clients), "user_id", "left")
    # Cut the snippet before the join: the join then moves title plus at most 250
    # characters per story instead of whole transcripts.
    stories = radio_news.select(F.col("id").alias("news_id"), "title", snippet(F.col("body")).alias("_snip"),
                                "outlet_id")
    names = outlets.select(F.col("id").alias("outlet_id"), F.col("name").alias("outlet_name"))
    seen = rows.select("client_id", "news_id").distinct()
    ids = seen.select("news_id").distinct()
    if fits_broadcast(ids, tuning):  # most stories are on no page: their text stays where it is
        stories = stories.join(F.broadcast(ids), "news_id", "left_semi")
    seen = seen.join(stories, "news_id", "left")
    seen = join_small(seen, names, ["outlet_id"], "left", tuning)
    seen = join_small(seen, keyword_lists(keywords), ["client_id"], "left", tuning,
                      bound=keywords.select("client_id", "id", "term"))
    terms = F.coalesce(F.col("terms"), F.array().cast("array<string>"))
    rendered = seen.select(F.col("client_id").alias("_client"), F.col("news_id").alias("_story"), "title", "outlet_name",
                           highlight(F.col("_snip"), terms).alias("snippet"))
    same = F.col("client_id").eqNullSafe(F.col("_client")) & (F.col("news_id") == F.col("_story"))
    return rows.join(rendered, same, "left").select(
        "user_id", F.col("rank").cast("int").alias("rank"), "news_id", "title", "outlet_name", "aired_at",
        format_es(F.col("aired_at")).alias("aired_label"), "snippet",
    )


def news_feed(user_clients: DataFrame, client_news: DataFrame, radio_news: DataFrame,
              outlets: DataFrame, keywords: DataFrame, page: int = 1, size: int = FEED_PAGE_SIZE,
              tuning: Tuning = DEFAULT, users: DataFrame | None = None,
              pairs: DataFrame | None = None) -> DataFrame:
    """One page of every user's rendered feed, or of the users listed in ``users`` (a
    one-column DataFrame of user ids).

    Columns: user_id, rank, news_id, title, outlet_name, aired_at, aired_label, snippet.
    """
    if users is not None:
        wanted = users.select(F.col(users.columns[0]).alias("user_id")).where(F.col("user_id").isNotNull())
        user_clients = user_clients.join(wanted, "user_id", "left_semi")
    if pairs is None:  # rendering reads the page several times: stories are matched once, into a checkpoint
        checkpoint_root(radio_news.sparkSession)
        pairs = matched_pairs(client_news, radio_news, keywords, tuning=tuning).checkpoint()
    rows = feed_page(user_clients, client_news, radio_news, keywords, page, size, tuning, pairs)
    return render_feed(rows, user_clients, radio_news, outlets, keywords, tuning)


__all__ = [
    "FEED_PAGE_SIZE", "feed_totals", "feed_page", "ranked_feed", "primary_client", "keyword_lists",
    "render_feed", "news_feed", "user_links",
]
