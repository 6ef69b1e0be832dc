"""Catalogue joins and reports that have no cross-check SQL."""

from sintonia.operators import catalog as cat
from sintonia.plans import catalog as cat_jobs
from sintonia.sources.schemas import SCHEMAS


def test_story_reach_estimate_is_close_and_covers_the_same_stories(spark, data_dir):
    for name in ("sf0.01", "sf0.1", "odd"):
        root = f"{data_dir}/{name}"
        exact = {r.news_id: r.users for r in cat_jobs.story_reach(spark, root).collect()}
        approx = {r.news_id: r.users_estimate for r in cat_jobs.story_reach_approx(spark, root).collect()}
        assert set(exact) == set(approx)
        close = sum(1 for k, v in exact.items() if abs(approx[k] - v) <= 0.05 * v)
        assert close >= 0.95 * len(exact)
        assert all(v >= 1 for v in approx.values())


def test_user_roles_and_access(spark):
    # Made-up accounts for the test.
    users = spark.createDataFrame([(1, "ana", 1, None), (2, "eva", 2, None), (3, "luis", 3, None), (4, "sin", 9, None)],
                                  SCHEMAS["users"])
    roles = spark.createDataFrame([(1, "admin"), (2, "auditor"), (3, "cliente")], SCHEMAS["roles"])
    links = spark.createDataFrame([(1, 5), (1, 3), (3, None), (None, 7)], "user_id long, client_id long")
    assert sorted(map(tuple, cat.user_roles(users, roles).collect())) == [
        (1, "ana", "admin"), (2, "eva", "auditor"), (3, "luis", "cliente")]
    access = {r.user_id: (r.role, r.primary_client_id, r.has_client, r.can_read_alerts)
              for r in cat.user_access(users, roles, links).collect()}
    assert access == {1: ("admin", 3, True, True), 2: ("auditor", None, False, True),
                      3: ("cliente", None, False, False)}


def test_filters_by_client_keeps_active_filters(spark):
    filters = spark.createDataFrame([(1, "f1", "d", False), (2, "f2", None, True), (3, "f3", None, None)],
                                    SCHEMAS["filters"])
    links = spark.createDataFrame([(10, 1), (10, 2), (11, 3), (12, 1), (None, 1)], SCHEMAS["client_filters"])
    got = sorted(map(tuple, cat.filters_by_client(filters, links).collect()))
    assert got == [(10, 1, "f1", "d"), (12, 1, "f1", "d")]
