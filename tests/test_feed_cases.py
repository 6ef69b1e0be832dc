"""Keyword feed semantics on small hand-built tables."""

import datetime

import pytest
from pyspark.sql import functions as F

from sintonia.config import Tuning
from sintonia.operators import feed as feed_ops
from sintonia.operators import matching as match_ops
from sintonia.sources.schemas import SCHEMAS

T0 = datetime.datetime(2024, 1, 3, 10, 0, 0)


def make(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def story(i, body, aired=T0, title=None, outlet=1):
    return (i, title, body, outlet, aired, aired, 60.0, None, None, None)


@pytest.fixture
def tables(spark):
    news = make(spark, "radio_news", [
        story(1, "el sol sale"),
        story(2, "nada que ver"),
        story(3, "sol y luna", aired=None),
        story(4, None, title="Sol en el título"),
    ])
    client_news = spark.createDataFrame(
        [(10, 1), (10, 1), (11, 1), (10, 2), (12, 3), (10, 4), (99, 777)], "client_id long, news_id long")
    keywords = make(spark, "keywords", [
        (1, 10, None, "sol", None, False),
        (2, 11, None, "SOL", None, True),       # only matching keyword of client 11 is deleted
        (3, 12, None, "luna", None, None),
        (4, 13, None, "sol", None, False),      # client 13 has no assignments
        (5, 10, None, None, None, False),
        (6, 10, None, "", None, False),
    ])
    users = spark.createDataFrame([(1, 10), (1, 11), (2, 12), (3, 13), (None, 10), (4, None)],
                                  "user_id long, client_id long")
    return news, client_news, keywords, users


def test_keyword_hits_semantics(tables):
    news, cn, kw, _ = tables
    hits = {(r.client_id, r.news_id, r.keyword_id) for r in match_ops.keyword_hits(cn, news, kw).collect()}
    # Empty term (6) matches every non-null text; repeated assignments give one row;
    # keywords of unassigned clients and stories missing from radio_news give nothing.
    assert hits == {(10, 1, 1), (10, 1, 6), (11, 1, 2), (10, 2, 6), (12, 3, 3), (10, 4, 1), (10, 4, 6)}


def test_active_only_drops_deleted_and_null_flags(tables):
    news, cn, kw, _ = tables
    pairs = {(r.client_id, r.news_id) for r in match_ops.matched_assignments(cn, news, kw, active_only=True)
             .collect()}
    assert (11, 1) not in pairs and (12, 3) not in pairs and (10, 1) in pairs


def test_matched_assignments_equals_hits_reduced(tables):
    news, cn, kw, _ = tables
    hits = match_ops.keyword_hits(cn, news, kw)
    reduced = {(r.client_id, r.news_id, r.n) for r in
               hits.groupBy("client_id", "news_id").agg(F.count("*").alias("n")).collect()}
    got = {(r.client_id, r.news_id, r.n_keywords) for r in match_ops.matched_assignments(cn, news, kw).collect()}
    assert got == reduced


def test_feed_totals_counts_routes_and_stories(tables):
    news, cn, kw, users = tables
    got = {r.user_id: (r.total, r.distinct_total, r.pages) for r in
           feed_ops.feed_totals(users, cn, news, kw).collect()}
    # User 1 reaches story 1 through clients 10 and 11: two routes, one story.
    assert got[1] == (4, 3, 1)
    assert got[2] == (1, 1, 1)
    assert got[3] == (0, 0, 0)
    assert got[4] == (0, 0, 0)
    assert None not in got


def test_feed_order_nulls_last(tables):
    news, cn, kw, users = tables
    rows = feed_ops.feed_page(users, cn, news, kw, page=1).where("user_id = 1").orderBy("rank").collect()
    assert [r.news_id for r in rows] == [4, 2, 1]


def test_page_below_one_is_rejected(tables):
    news, cn, kw, users = tables
    with pytest.raises(ValueError):
        feed_ops.feed_page(users, cn, news, kw, page=0)


def test_ties_break_by_id_descending(spark):
    news = make(spark, "radio_news", [story(i, "sol") for i in range(1, 22)])
    cn = spark.createDataFrame([(1, i) for i in range(1, 22)], "client_id long, news_id long")
    kw = make(spark, "keywords", [(1, 1, None, "sol", None, False)])
    users = spark.createDataFrame([(7, 1)], "user_id long, client_id long")
    page2 = feed_ops.feed_page(users, cn, news, kw, page=2).collect()
    assert [(r.rank, r.news_id) for r in page2] == [(21, 1)]


def test_rendered_snippet_truncates_before_highlighting(spark):
    long_body = "x" * 260 + " sol"
    news = make(spark, "radio_news", [story(1, long_body), story(2, "Hay SOL hoy")])
    cn = spark.createDataFrame([(1, 1), (1, 2)], "client_id long, news_id long")
    kw = make(spark, "keywords", [(1, 1, None, "sol", None, False)])
    users = spark.createDataFrame([(7, 1)], "user_id long, client_id long")
    outlets = make(spark, "outlets", [(1, "Onda Uno  ", False)])
    rows = {r.news_id: r for r in feed_ops.news_feed(users, cn, news, outlets, kw).collect()}
    assert rows[1].snippet == "x" * 250 + "..."
    assert rows[2].snippet == 'Hay <span class="highlight">SOL</span> hoy'
    assert rows[2].outlet_name == "Onda Uno  "
    assert rows[2].aired_label == "miércoles - 2024-01-03 10:00:00"


def test_fallback_paths_give_same_feed(spark, tables):
    news, cn, kw, users = tables
    tiny = Tuning(broadcast_max_rows=0, broadcast_max_bytes=0, hot_key_rows=1, salt_buckets=3)
    for fn in (feed_ops.feed_totals, feed_ops.ranked_feed):
        a = sorted(map(tuple, fn(users, cn, news, kw).collect()))
        b = sorted(map(tuple, fn(users, cn, news, kw, tuning=tiny).collect()))
        assert a == b
    a = sorted(map(tuple, match_ops.keyword_hits(cn, news, kw).collect()))
    b = sorted(map(tuple, match_ops.keyword_hits(cn, news, kw, tuning=tiny).collect()))
    assert a == b


def test_feed_for_selected_users(spark, tables):
    news, cn, kw, users = tables
    outlets = make(spark, "outlets", [(1, "Uno", False)])
    only = spark.createDataFrame([(2,)], "user_id long")
    rows = feed_ops.news_feed(users, cn, news, outlets, kw, users=only).collect()
    assert {r.user_id for r in rows} == {2}


def test_shared_matched_pairs_give_the_same_feed(spark, tables):
    news, cn, kw, users = tables
    shared = match_ops.matched_pairs(cn, news, kw).checkpoint()
    a = sorted(map(tuple, feed_ops.feed_totals(users, cn, news, kw).collect()))
    b = sorted(map(tuple, feed_ops.feed_totals(users, cn, news, kw, pairs=shared).collect()))
    assert a == b
    a = sorted(map(tuple, feed_ops.ranked_feed(users, cn, news, kw).collect()))
    b = sorted(map(tuple, feed_ops.ranked_feed(users, cn, news, kw, pairs=shared).collect()))
    assert a == b
