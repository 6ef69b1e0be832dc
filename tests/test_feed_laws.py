"""Laws that tie the feed jobs together, checked on the test tables."""

import pytest

from sintonia.plans import feed


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_pages_partition_the_ranked_feed(spark, root):
    ranked = feed.ranked_feed_all_pages(spark, root).collect()
    for page in (1, 2, 3):
        want = sorted((r.user_id, r.rank, r.news_id) for r in ranked if r.page == page)
        got = sorted((r.user_id, r.rank, r.news_id) for r in feed.feed_page(spark, root, page=page).collect())
        assert got == want
    by_user = {}
    for r in ranked:
        by_user.setdefault(r.user_id, []).append(r.rank)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in by_user.values())


def test_users_only_see_entitled_stories(spark, root):
    matched = {(r.user_id, r.news_id) for r in feed.distinct_matches(spark, root).collect()}
    entitled = {(r.user_id, r.news_id) for r in feed.entitled_news(spark, root).collect()}
    assert matched <= entitled


def test_distinct_totals_agree_with_distinct_matches(spark, root):
    counts = {}
    for r in feed.distinct_matches(spark, root).collect():
        counts[r.user_id] = counts.get(r.user_id, 0) + 1
    for r in feed.feed_totals(spark, root).collect():
        assert r.distinct_total == counts.get(r.user_id, 0)
        assert r.total >= r.distinct_total
