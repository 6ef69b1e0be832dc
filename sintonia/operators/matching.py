"""Matching stories against the keywords of the clients they are assigned to.

A story is tested only against keywords of clients it is assigned to, never
against the whole keyword table.  The plan is built so that story bodies cross the
network once:

1. assignments (``client_news``) and lower-cased story text are joined on
   ``news_id``: the only shuffle that carries bodies;
2. the per-client keyword table is joined on ``client_id`` with the LIKE test as the
   join's residual condition, so a (story, keyword) pair is materialised only when
   it matches.  The keyword side is broadcast when a size check passes; otherwise
   an index finds the terms that each story mentions, whoever they belong to
   (:mod:`sintonia.operators.mentions`), and only mentions are joined to
   assignments and keywords.

Everything downstream (user fan-out, counts, ranks) works on narrow id rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sintonia.config import DEFAULT, Tuning, effective
from sintonia.functions.matching import prepared_terms, story_matches
from sintonia.operators.joins import fits_broadcast, join_small, skew_join
from sintonia.operators.mentions import literal_terms, mentions, pattern_terms
from sintonia.operators.partitioning import shuffle_tasks, spread
from sintonia.session import checkpoint_root


def _match() -> Column:
    """The LIKE test between prepared story text and prepared keyword columns."""
    return story_matches(F.col("title_l"), F.col("body_l"), F.col("term_l"), F.col("term_re"),
                         F.col("term_plain"))


def assignments(client_news: DataFrame) -> DataFrame:
    """Client–story assignment rows with both ids present (repeats kept)."""
    return client_news.where(F.col("client_id").isNotNull() & F.col("news_id").isNotNull()).select(
        "client_id", "news_id")


def story_texts(radio_news: DataFrame) -> DataFrame:
    """Lower-cased title and body per story, computed once per story."""
    return spread(radio_news, "id").select(
        F.col("id").alias("news_id"), "aired_at", "outlet_id", "slot_id",
        F.lower("title").alias("title_l"), F.lower("body").alias("body_l"),
    )


def match_keywords(keywords: DataFrame, active_only: bool = False) -> DataFrame:
    """Keywords that can match: non-NULL term and client, optionally only active ones."""
    k = keywords.where(F.col("term").isNotNull() & F.col("client_id").isNotNull())
    if active_only:
        k = k.where(F.col("is_deleted") == F.lit(False))
    k = k.select(F.col("id").alias("keyword_id"), F.col("client_id").alias("k_client_id"), "term",
                 "is_deleted")
    return prepared_terms(k)


def term_groups(kw: DataFrame, tuning: Tuning = DEFAULT) -> DataFrame:
    """Prepared keywords gathered into rows of about ``terms_per_group`` terms of one client.

    Columns: client_id, terms.  A client with many terms has several rows, so none grows
    with the table.
    """
    size = effective(tuning, kw.sparkSession).terms_per_group
    groups = kw.groupBy("k_client_id").agg(F.ceil(F.count(F.lit(1)) / F.lit(size)).alias("_groups"))
    numbered = join_small(kw, groups, ["k_client_id"], "inner", tuning).withColumn(
        "_group", F.pmod(F.xxhash64("keyword_id"), F.col("_groups")))
    term = F.struct(*[c for c in kw.columns if c != "k_client_id"])
    return numbered.groupBy(F.col("k_client_id").alias("client_id"), "_group").agg(
        F.collect_list(term).alias("terms")).drop("_group")


def _hits(client_news: DataFrame, radio_news: DataFrame, keywords: DataFrame, active_only: bool,
          tuning: Tuning, semi: bool) -> DataFrame:
    kw = match_keywords(keywords, active_only)
    pairs = assignments(client_news)
    stories = story_texts(radio_news)
    if fits_broadcast(kw, tuning):
        cand = pairs.join(stories, "news_id")
        cond = (F.col("client_id") == F.col("k_client_id")) & _match()
        if semi:
            return cand.join(F.broadcast(kw), cond, "left_semi")
        return cand.join(F.broadcast(kw), cond, "inner")
    # Keyword table too large to copy everywhere: find what each story mentions of all terms, once
    # per story, then keep mentions of terms that belong to a client the story is assigned to.
    said = mentions(stories, pattern_terms(kw), tuning).drop("in_title").join(pairs, "news_id")
    checkpoint_root(kw.sparkSession)
    owned = kw.withColumnRenamed("k_client_id", "client_id").drop("term_re", "term_plain")
    hits = skew_join(said.checkpoint(), owned, ["client_id", "term_l"], "inner", tuning, salt_cols=["news_id"])
    return hits.withColumn("k_client_id", F.col("client_id"))


def keyword_hits(client_news: DataFrame, radio_news: DataFrame, keywords: DataFrame,
                 active_only: bool = False, tuning: Tuning = DEFAULT,
                 story_cols: Sequence[str] = ()) -> DataFrame:
    """One row per distinct (client_id, news_id, keyword_id) where the client's keyword matches
    an existing story assigned to it.  Deleted keywords count unless ``active_only``.

    Columns: client_id, news_id, keyword_id, term, is_deleted, then ``story_cols``
    (aired_at, outlet_id), which the match has read already.
    """
    hits = _hits(client_news, radio_news, keywords, active_only, tuning, semi=False)
    # term and is_deleted depend on keyword_id, and story columns on news_id, so a distinct
    # over all columns has one row per triple and plans as a hash aggregate (no sort).
    return hits.select("client_id", "news_id", "keyword_id", "term", "is_deleted", *story_cols).distinct()


def matched_assignments(client_news: DataFrame, radio_news: DataFrame, keywords: DataFrame,
                        active_only: bool = False, tuning: Tuning = DEFAULT) -> DataFrame:
    """Distinct matched (client_id, news_id) pairs with ``n_keywords``, the number of distinct
    keywords of the client that match the story."""
    hits = _hits(client_news, radio_news, keywords, active_only, tuning, semi=False)
    return (
        hits.select("client_id", "news_id", "keyword_id").dropDuplicates()
        .groupBy("client_id", "news_id").agg(F.count(F.lit(1)).alias("n_keywords"))
    )


def matched_pairs(client_news: DataFrame, radio_news: DataFrame, keywords: DataFrame,
                  active_only: bool = False, tuning: Tuning = DEFAULT,
                  story_cols: Sequence[str] = ("aired_at", "outlet_id")) -> DataFrame:
    """Distinct matched (client_id, news_id) pairs with columns of the story (aired_at, outlet_id, slot_id).

    Uses a semi join, so the keyword test for an assignment stops at its first match.
    """
    hits = _hits(client_news, radio_news, keywords, active_only, tuning, semi=True)
    return hits.select("client_id", "news_id", *story_cols).dropDuplicates(["client_id", "news_id"])


def named_stories(client_news: DataFrame, radio_news: DataFrame, client_accounts: DataFrame,
                  tuning: Tuning = DEFAULT) -> DataFrame:
    """Stories that name an active client but are not assigned to it: client_id, news_id, in_title.

    A name counts wherever it stands, in any case, taken literally and without the spaces around
    it. Clients that share a name each get the story.
    """
    clients = client_accounts.where(F.col("is_deleted") == F.lit(False)).select(
        F.col("id").alias("client_id"), F.lower(F.trim("name")).alias("term_l")).where("term_l != ''")
    stories = story_texts(radio_news).select("news_id", "title_l", "body_l")
    said = mentions(stories, literal_terms(clients.withColumnRenamed("term_l", "term")), tuning).checkpoint()
    named = join_small(said, clients, ["term_l"], "inner", tuning).groupBy("client_id", "news_id").agg(
        F.bool_or("in_title").alias("in_title"))
    return named.join(assignments(client_news), ["client_id", "news_id"], "left_anti")


def named_articles(online_news: DataFrame, keywords: DataFrame, tuning: Tuning = DEFAULT) -> DataFrame:
    """Online articles that an active keyword matches: client_id, article_id, n_keywords, in_title.

    Every article is tested for every client's keywords, as nothing assigns articles beforehand. Terms
    without a client, and blank ones, don't count. ``in_title`` tells whether any of them is in the title.
    """
    owned = keywords.where((F.col("is_deleted") == F.lit(False)) & F.col("client_id").isNotNull() & (F.trim("term") != "")).select(
        "client_id", F.col("id").alias("keyword_id"), F.lower("term").alias("term_l"))
    texts = spread(online_news, "id").select(F.col("id").alias("news_id"), F.lower("title").alias("title_l"),
                                             F.lower("body").alias("body_l"))
    said = mentions(texts, pattern_terms(owned.select(F.col("term_l").alias("term"))), tuning).checkpoint()
    return join_small(said, owned, ["term_l"], "inner", tuning).groupBy("client_id", F.col("news_id").alias("article_id")).agg(
        F.count_distinct("keyword_id").alias("n_keywords"), F.bool_or("in_title").alias("in_title"))


def user_links(user_clients: DataFrame) -> DataFrame:
    """Distinct (user_id, client_id) links with both ids present."""
    return user_clients.where(F.col("user_id").isNotNull() & F.col("client_id").isNotNull()).select(
        "user_id", "client_id").dropDuplicates()


def fan_out_to_users(client_rows: DataFrame, user_clients: DataFrame,
                     tuning: Tuning = DEFAULT) -> DataFrame:
    """Attach every user linked to each row's client.

    Both sides can be heavy for one client (a client followed by many users and
    assigned many stories), so the join checks the link table's size before
    broadcasting it and otherwise splits hot clients across tasks.
    """
    raw = user_clients.where(F.col("user_id").isNotNull() & F.col("client_id").isNotNull()).select(
        "user_id", "client_id")
    links = user_links(user_clients)
    if fits_broadcast(raw, tuning):
        return client_rows.join(F.broadcast(links), "client_id")
    # The salted join reads its large side twice, to find hot clients and to join. The rows are
    # narrow, but a whole keyword match can stand behind them: it runs once, into a checkpoint.
    checkpoint_root(client_rows.sparkSession)
    return skew_join(client_rows.checkpoint(), links, ["client_id"], "inner", tuning)


def entitled_news(user_clients: DataFrame, client_news: DataFrame, radio_news: DataFrame,
                  tuning: Tuning = DEFAULT) -> DataFrame:
    """Stories each user may see, one row per route through one of the user's clients,
    before any keyword test.  Columns: user_id, client_id, news_id, aired_at."""
    routes = assignments(client_news).dropDuplicates()
    stories = radio_news.select(F.col("id").alias("news_id"), "aired_at")
    with_story = routes.join(stories, "news_id")
    return fan_out_to_users(with_story, user_clients, tuning).select(
        "user_id", "client_id", "news_id", "aired_at")


def user_matches(user_clients: DataFrame, client_news: DataFrame, radio_news: DataFrame,
                 keywords: DataFrame, active_only: bool = False,
                 tuning: Tuning = DEFAULT, pairs: DataFrame | None = None) -> DataFrame:
    """Matched (user_id, client_id, news_id) routes, distinct, with aired_at and outlet_id.

    ``pairs`` takes a precomputed :func:`matched_pairs` table (for example one written
    once and shared by several feed jobs) instead of matching again.
    """
    if pairs is None:
        pairs = matched_pairs(client_news, radio_news, keywords, active_only, tuning)
    return fan_out_to_users(pairs, user_clients, tuning).select(
        "user_id", "client_id", "news_id", "aired_at", "outlet_id")


def client_sets(links: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Groups rows of ``links`` (``key``, client_id; no repeats) that lead to the same clients.

    Users who follow the same clients have the same feed, and stories that match the same clients
    have the same readers, so each group needs to be worked out once.  Returns the sets (set_id,
    clients in ascending order, n members) and their members (``key``, set_id).  A set is named
    after its smallest member.
    """
    listed = links.groupBy(key).agg(F.array_sort(F.collect_list("client_id")).alias("clients"))
    sets = listed.groupBy("clients").agg(F.min(key).alias("set_id"), F.count(F.lit(1)).alias("n"))
    return sets.select("set_id", "clients", "n"), listed.join(sets, "clients").select(key, "set_id")


def _two_clients(sets: DataFrame, name: str) -> DataFrame:
    """Every two clients of each set, the smaller id first."""
    firsts = sets.select(F.col("set_id").alias(name), "n", "clients", F.posexplode("clients").alias("_at", "_a"))
    return firsts.select(name, "n", "_a", F.explode(F.slice("clients", F.col("_at") + 2, F.size("clients"))).alias("_b"))


def members_reached(sets: DataFrame, others: DataFrame) -> DataFrame:
    """How many members of ``others`` each of ``sets`` shares a client with (both from :func:`client_sets`).

    Columns: set_id, ``routes``, where a member counts once per shared client, and ``reached``,
    where it counts once.  Routes are sums over clients; only sets that share two clients or more
    are compared one by one, so a client with many users and many stories costs no more than others.
    """
    per_client = others.select(F.explode("clients").alias("client_id"), "n").groupBy("client_id").agg(F.sum("n").alias("_n"))
    routes = (sets.select("set_id", F.explode("clients").alias("client_id")).join(per_client, "client_id")
              .groupBy("set_id").agg(F.sum("_n").alias("routes")))
    met = _two_clients(sets, "set_id").drop("n").join(_two_clients(others, "_other"), ["_a", "_b"])
    # Of k shared clients, k - 1 lead to a member already counted; they form k(k - 1) / 2 pairs.
    beyond_first = F.round((F.sqrt(8 * F.count(F.lit(1)) + 1) - 1) / 2).cast("long")
    again = met.groupBy("set_id", "_other", "n").agg(beyond_first.alias("_again")).groupBy("set_id").agg(
        F.sum(F.col("n") * F.col("_again")).alias("_again"))
    return routes.join(again, "set_id", "left").select(
        "set_id", "routes", (F.col("routes") - F.coalesce("_again", F.lit(0))).alias("reached"))


def with_earlier_clients(pairs: DataFrame, story_cols: Sequence[str] = ("aired_at",)) -> DataFrame:
    """Distinct (client_id, news_id) ``pairs`` with ``earlier``: the smaller ids of clients that the story matches too."""
    stories = pairs.groupBy("news_id").agg(*[F.first(c).alias(c) for c in story_cols],
                                           F.array_sort(F.collect_set("client_id")).alias("_clients"))
    return stories.select("news_id", *story_cols, "_clients", F.posexplode("_clients").alias("_at", "client_id")).select(
        "client_id", "news_id", *story_cols, F.slice("_clients", F.lit(1), F.col("_at")).alias("earlier"))


def feed_stories(stories: DataFrame, feeds: DataFrame, tuning: Tuning = DEFAULT) -> DataFrame:
    """Distinct stories of each feed (sets of clients): columns of ``stories`` (:func:`with_earlier_clients`) and set_id.

    A story that reaches a feed through several clients counts for the first of them.  The row
    itself tells, so repeats are dropped where they arise and feeds are never shuffled.
    """
    follows = feeds.select("set_id", F.col("clients").alias("_feed"), F.explode("clients").alias("client_id"))
    first = (F.size("earlier") == 0) | (F.size("_feed") == 1) | ~F.arrays_overlap("earlier", "_feed")
    return join_small(stories, follows, ["client_id"], "inner", tuning).where(first).drop("client_id", "earlier", "_feed")


def distinct_matches(user_clients: DataFrame, client_news: DataFrame, radio_news: DataFrame,
                     keywords: DataFrame, active_only: bool = False,
                     tuning: Tuning = DEFAULT, pairs: DataFrame | None = None) -> DataFrame:
    """One row per user and matched story, however many clients or keywords lead to it.
    Columns: user_id, news_id, aired_at.

    A client with many users and many stories makes a row for each combination.  These rows
    are made last, from stories dealt evenly over the tasks, and never move.
    """
    if pairs is None:
        pairs = matched_pairs(client_news, radio_news, keywords, active_only, tuning)
    feeds, readers = client_sets(user_links(user_clients), "user_id")
    checkpoint_root(pairs.sparkSession)
    stories = with_earlier_clients(pairs).repartition(shuffle_tasks(pairs.sparkSession), "news_id").checkpoint()
    return join_small(feed_stories(stories, feeds, tuning), readers, ["set_id"], "inner", tuning, bound=user_clients).select(
        "user_id", "news_id", "aired_at")
