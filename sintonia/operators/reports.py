"""Monitoring-volume reports built on the keyword matches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sintonia.config import DEFAULT, Tuning
from sintonia.operators.joins import fits_broadcast, join_small
from sintonia.operators.matching import (
    assignments, client_sets, keyword_hits, matched_pairs, members_reached, user_links,
)
from sintonia.operators.partitioning import spread
from sintonia.session import checkpoint_root


def client_match_counts(client_news: DataFrame, radio_news: DataFrame, keywords: DataFrame,
                        clients: DataFrame, tuning: Tuning = DEFAULT) -> DataFrame:
    """Per client account (deleted included): distinct existing stories assigned to it, and how
    many of those its keywords match.  Counts are aggregated with map-side partial
    results, so a client holding a large share of assignments is not a hot task."""
    existing = radio_news.select(F.col("id").alias("news_id"))
    assigned = (assignments(client_news).join(existing, "news_id", "left_semi").dropDuplicates()
                .groupBy("client_id").agg(F.count(F.lit(1)).alias("assigned")))
    matched = (matched_pairs(client_news, radio_news, keywords, tuning=tuning)
               .groupBy("client_id").agg(F.count(F.lit(1)).alias("matched")))
    base = clients.select(F.col("id").alias("client_id"), "name")
    out = base.join(assigned, "client_id", "left").join(matched, "client_id", "left")
    return out.select("client_id", "name",
                      F.coalesce("assigned", F.lit(0)).cast("long").alias("assigned"),
                      F.coalesce("matched", F.lit(0)).cast("long").alias("matched"))


def keyword_hit_counts(client_news: DataFrame, radio_news: DataFrame, keywords: DataFrame,
                       tuning: Tuning = DEFAULT) -> DataFrame:
    """Distinct matched stories per keyword within its client's assignments; 0 for keywords that
    never match (NULL terms and unknown clients included)."""
    hits = keyword_hits(client_news, radio_news, keywords, tuning=tuning)
    per_kw = hits.groupBy("keyword_id").agg(F.count(F.lit(1)).alias("matched_stories"))
    base = keywords.select(F.col("id").alias("keyword_id"), "client_id", "term")
    return base.join(per_kw, "keyword_id", "left").select(
        "keyword_id", "client_id", "term",
        F.coalesce("matched_stories", F.lit(0)).cast("long").alias("matched_stories"))


def client_outlet_counts(client_news: DataFrame, radio_news: DataFrame, keywords: DataFrame,
                         outlets: DataFrame, tuning: Tuning = DEFAULT) -> DataFrame:
    """Distinct matched stories per client and story outlet (NULL outlet as its own group)."""
    pairs = matched_pairs(client_news, radio_news, keywords, tuning=tuning)
    counts = pairs.groupBy("client_id", "outlet_id").agg(F.count(F.lit(1)).alias("stories"))
    names = outlets.select(F.col("id").alias("outlet_id"), F.col("name").alias("outlet_name"))
    return join_small(counts, names, ["outlet_id"], "left", tuning).select(
        "client_id", "outlet_id", "outlet_name", "stories")


def story_reach(user_clients: DataFrame, client_news: DataFrame, radio_news: DataFrame,
                keywords: DataFrame, tuning: Tuning = DEFAULT) -> DataFrame:
    """Number of distinct users who see each matched story in their feed.

    Users are counted by client and corrected for those whom several clients lead to the same
    story, so no row is made for each user and story.
    """
    pairs = matched_pairs(client_news, radio_news, keywords, tuning=tuning).select("client_id", "news_id")
    checkpoint_root(pairs.sparkSession)
    stories, members = client_sets(pairs.checkpoint(), "news_id")
    feeds, _ = client_sets(user_links(user_clients), "user_id")
    return members.join(members_reached(stories, feeds), "set_id").select("news_id", F.col("reached").alias("users"))


def story_reach_approx(user_clients: DataFrame, client_news: DataFrame, radio_news: DataFrame,
                       keywords: DataFrame, rsd: float = 0.02, tuning: Tuning = DEFAULT) -> DataFrame:
    """HyperLogLog estimate of the users who see each matched story.

    Each client's users are sketched once, and the sketches of a story's clients are merged.  The
    set of stories is exact; estimates are never below 1.
    """
    pairs = matched_pairs(client_news, radio_news, keywords, tuning=tuning).select("client_id", "news_id")
    checkpoint_root(pairs.sparkSession)
    stories, members = client_sets(pairs.checkpoint(), "news_id")
    size = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    users = user_links(user_clients).groupBy("client_id").agg(F.hll_sketch_agg("user_id", size).alias("_users"))
    merged = stories.select("set_id", F.explode("clients").alias("client_id")).join(users, "client_id").groupBy("set_id").agg(
        F.hll_sketch_estimate(F.hll_union_agg("_users")).alias("_est"))
    return members.join(merged, "set_id").select(
        "news_id", F.greatest(F.col("_est"), F.lit(1)).cast("double").alias("users_estimate"))


def keyword_suggestions(client_news: DataFrame, radio_news: DataFrame, keywords: DataFrame, count: int = 20,
                        tuning: Tuning = DEFAULT) -> DataFrame:
    """The words most typical of each client's stories that none of its keywords contains.

    Columns: client_id, rank, word, client_stories, all_stories, score. A word scores by how many more of the
    client's stories hold it than of all stories, scaled by both numbers of stories; repeats in a story count once.
    Words are runs of letters, in lower case. Ties go by word.
    """
    both = F.concat_ws(" ", F.lower("title"), F.lower("body"))
    stories = spread(radio_news, "id").select(F.col("id").alias("news_id"),
                                              F.array_distinct(F.regexp_extract_all(both, F.lit(r"(\p{L}+)"), 1)).alias("words"))
    total = radio_news.agg(F.count(F.lit(1))).scalar()
    pairs = assignments(client_news).distinct().join(stories, "news_id")
    everywhere = stories.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("all_stories"))
    # Counted on each task first, so a client with very many stories sends one row a word and task.
    said = pairs.select("client_id", F.explode("words").alias("word")).groupBy("client_id", "word").agg(
        F.count(F.lit(1)).alias("client_stories"))
    sizes = pairs.groupBy("client_id").agg(F.count(F.lit(1)).alias("_stories"))
    scored = join_small(said, sizes, ["client_id"], "inner", tuning).join(everywhere, "word").withColumn(
        "score", F.col("client_stories") * total - F.col("all_stories") * F.col("_stories")).where("score > 0")
    terms = keywords.where("client_id is not null and term != ''").select(F.col("client_id").alias("_owner"), F.lower("term").alias("_term"))
    has = (F.col("client_id") == F.col("_owner")) & F.col("_term").contains(F.col("word"))
    fresh = scored.join(F.broadcast(terms) if fits_broadcast(terms, tuning) else terms, has, "left_anti")
    best = Window.partitionBy("client_id").orderBy(F.desc("score"), "word")
    return fresh.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select(
        "client_id", "rank", "word", "client_stories", "all_stories", "score")


def coverage_surges(client_news: DataFrame, radio_news: DataFrame, keywords: DataFrame, days: int = 7,
                    tuning: Tuning = DEFAULT) -> DataFrame:
    """Matched stories per client and air date beside the daily average of the ``days`` dates before.

    Dates without stories count as 0, also those before a client's first story. A story counts on the date it
    aired, however late it was uploaded. Columns: client_id, aired_on, stories, previous_average.
    """
    pairs = matched_pairs(client_news, radio_news, keywords, tuning=tuning).where(F.col("aired_at").isNotNull())
    daily = pairs.groupBy("client_id", F.to_date("aired_at").alias("aired_on")).agg(F.count(F.lit(1)).alias("stories"))
    # A client has one row a day here, so its window stays small.
    before = Window.partitionBy("client_id").orderBy(F.unix_date("aired_on")).rangeBetween(-days, -1)
    return daily.withColumn("previous_average", F.coalesce(F.sum("stories").over(before), F.lit(0)) / F.lit(float(days)))


def programme_coverage(client_news: DataFrame, radio_news: DataFrame, keywords: DataFrame, programs: DataFrame,
                       outlets: DataFrame, rates: DataFrame, tuning: Tuning = DEFAULT) -> DataFrame:
    """Matched stories per client and programme, with the programme's lowest and highest rate and what the
    stories would cost at each.

    Stories without a programme form a group of their own. A programme that is deleted, or whose outlet is
    unknown, is off the rate card and has no rate.
    """
    pairs = matched_pairs(client_news, radio_news, keywords, tuning=tuning, story_cols=("slot_id",))
    counts = pairs.groupBy("client_id", F.col("slot_id").alias("program_id")).agg(F.count(F.lit(1)).alias("stories"))
    known = outlets.select(F.col("id").alias("outlet_id"), F.lit(True).alias("_known"))
    ranges = rates.groupBy("program_id").agg(F.min("rate").alias("lowest_rate"), F.max("rate").alias("highest_rate"))
    card = join_small(programs.select(F.col("id").alias("program_id"), F.col("name").alias("program_name"), "outlet_id",
                                      "is_deleted"), known, ["outlet_id"], "left", tuning)
    card = card.join(ranges, "program_id", "left")
    listed = F.col("_known") & (F.col("is_deleted") == F.lit(False))
    card = card.select("program_id", "program_name", "outlet_id",
                       *(F.when(listed, F.col(c)).alias(c) for c in ("lowest_rate", "highest_rate")))
    out = join_small(counts, card, ["program_id"], "left", tuning)
    return out.select("client_id", "program_id", "program_name", "outlet_id", "stories", "lowest_rate", "highest_rate",
                      (F.col("stories") * F.col("lowest_rate")).alias("lowest_cost"),
                      (F.col("stories") * F.col("highest_rate")).alias("highest_cost"))
