"""Feeds of users and clients that share much: right rows, without a shuffled row for each user and story."""

import datetime
import random
import re

import pytest

from sintonia.config import DEFAULT, Tuning
from sintonia.operators import feed, matching, reports
from sintonia.sources.schemas import SCHEMAS

SHUFFLED = Tuning(broadcast_max_rows=0, hot_key_rows=3, salt_buckets=3)


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up links: client 1 has most users and stories, some users follow and some stories match many clients."""
    rng = random.Random(5)
    links = [(u, c) for u in range(1, 40) for c in {1, *rng.sample(range(1, 9), rng.choice([0, 0, 1, 2, 7]))} if u % 7 or c > 1]
    pairs = [(c, s) for s in range(1, 120) for c in {1, *rng.sample(range(1, 9), rng.choice([0, 0, 1, 3, 7]))} if s % 5 or c > 1]
    day = lambda s: None if s % 11 == 0 else datetime.datetime(2024, 1, 1 + s % 9)
    stories = [(s, "t", "sol", 1, day(s), None, 1.0, None, None, None) for s in range(1, 120)]
    keywords = [(c, c, None, "sol", None, False) for c in range(1, 9)]
    frame = lambda rows, name: spark.createDataFrame(rows, SCHEMAS[name])
    feeds = {}
    for u, c in links:
        feeds.setdefault(u, []).extend(s for k, s in pairs if k == c)
    order = lambda s: (day(s) is None, -(day(s) or datetime.datetime.min).toordinal(), -s)
    ranked = {u: sorted(set(of), key=order) for u, of in feeds.items()}
    # Repeated rows count once.
    args = (spark.createDataFrame(links + links[:9], "user_id long, client_id long"),
            spark.createDataFrame(pairs + pairs[:9], "client_id long, news_id long"),
            frame(stories, "radio_news"), frame(keywords, "keywords"))
    return args, feeds, ranked


def shuffles_user_rows(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.search(r"Exchange \w+partitioning\(user_id#\w+( ASC[^,]*)?, (news_id|aired_at)", plan) is not None


@pytest.mark.parametrize("tuning", [DEFAULT, SHUFFLED], ids=["copied", "shuffled"])
def test_distinct_matches(tables, tuning):
    args, _, ranked = tables
    got = matching.distinct_matches(*args, tuning=tuning)
    assert not shuffles_user_rows(got)
    assert sorted((r.user_id, r.news_id) for r in got.collect()) == sorted((u, s) for u, of in ranked.items() for s in of)


@pytest.mark.parametrize("tuning", [DEFAULT, SHUFFLED], ids=["copied", "shuffled"])
def test_whole_feeds_are_ranked_by_slices_of_stories(tables, tuning, monkeypatch):
    args, _, ranked = tables
    monkeypatch.setattr(feed, "ROWS_PER_SLICE", 100)
    got = feed.ranked_feed(*args, tuning=tuning)
    assert "news_id" in got.columns and not shuffles_user_rows(got)
    want = sorted((u, s, k, -(-k // 20)) for u, of in ranked.items() for k, s in enumerate(of, 1))
    assert sorted(map(tuple, got.collect())) == want
    if tuning is DEFAULT:  # ranking and its offsets use the slices as they are dealt
        assert "hashpartitioning(_slice" not in got._jdf.queryExecution().executedPlan().toString()


def test_totals_make_no_row_for_each_user_and_story(tables):
    args, feeds, ranked = tables
    got = feed.feed_totals(*args)
    assert not shuffles_user_rows(got)
    assert {r.user_id: (r.total, r.distinct_total) for r in got.collect()} == {
        u: (len(feeds[u]), len(ranked[u])) for u in feeds}


def test_reach_makes_no_row_for_each_user_and_story(tables):
    args, _, ranked = tables
    got = reports.story_reach(*args)
    assert not shuffles_user_rows(got)
    seen = [s for of in ranked.values() for s in of]
    assert {r.news_id: r.users for r in got.collect()} == {s: seen.count(s) for s in seen}


@pytest.mark.parametrize("page", [1, 2, 60])
def test_pages_take_few_stories_of_each_client(tables, page):
    args, _, ranked = tables
    got = feed.feed_page(*args, page=page)
    if page < 50:
        assert re.search(r"WindowGroupLimit \[client_id", got._jdf.queryExecution().executedPlan().toString())
    lo = 20 * (page - 1)
    assert sorted((r.user_id, r["rank"], r.news_id) for r in got.collect()) == sorted(
        (u, k, s) for u, of in ranked.items() for k, s in enumerate(of, 1) if lo < k <= lo + 20)


def test_users_of_a_client_share_rendered_stories(tables, spark):
    (links, pairs, stories, keywords), _, ranked = tables
    outlets = spark.createDataFrame([(1, "Radio", False)], "id long, name string, is_deleted boolean")
    got = feed.news_feed(links, pairs, stories, outlets, keywords)
    above_joins = got._jdf.queryExecution().optimizedPlan().toString().split("Join")[0]
    assert "snippet" in above_joins and "regexp_replace" not in above_joins
    assert sorted((r.user_id, r["rank"], r.news_id, r.outlet_name, r.snippet) for r in got.collect()) == sorted(
        (u, k, s, "Radio", '<span class="highlight">sol</span>') for u, of in ranked.items() for k, s in enumerate(of[:20], 1))


def test_only_stories_on_the_page_send_their_text(tables, spark):
    (links, pairs, stories, keywords), _, ranked = tables
    outlets = spark.createDataFrame([(1, "Radio", False)], "id long, name string, is_deleted boolean")
    got = feed.news_feed(links, pairs, stories, outlets, keywords, page=2)
    assert "Join LeftSemi, (news_id" in got._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r.user_id, r["rank"], r.news_id, r.title) for r in got.collect()) == sorted(
        (u, k, s, "t") for u, of in ranked.items() for k, s in enumerate(of, 1) if 20 < k <= 40)
