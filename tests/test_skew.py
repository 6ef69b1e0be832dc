"""A client holding a third of all assignments is split, and results do not change."""

import datetime

from pyspark.sql import functions as F

from sintonia.config import Tuning
from sintonia.operators import feed as feed_ops
from sintonia.operators import matching as match_ops
from sintonia.operators.joins import hot_keys, skew_join
from sintonia.sources.schemas import SCHEMAS

T0 = datetime.datetime(2024, 6, 1)


def _skewed(spark, n=900):
    news = spark.createDataFrame(
        [(i, f"t{i}", ["sol y mar", "lluvia", "SOLAR", None][i % 4], i % 5, T0 + datetime.timedelta(minutes=i),
          T0, 1.0, None, None, None) for i in range(n)], SCHEMAS["radio_news"])
    # Client 1 holds a third of the assignment rows; the rest are spread thin.
    cn = spark.createDataFrame([(1 if i % 3 == 0 else 2 + i % 50, i) for i in range(n)], "client_id long, news_id long")
    kw = spark.createDataFrame([(c * 10 + j, c, None, t, None, False) for c in range(1, 52)
                                for j, t in enumerate(["sol", "mar%", "lluv_a"])], SCHEMAS["keywords"])
    users = spark.createDataFrame([(u, 1 if u % 3 == 0 else 2 + u % 50) for u in range(200)],
                                  "user_id long, client_id long")
    return news, cn, kw, users


def test_only_the_hot_client_is_salted(spark):
    _, cn, _, _ = _skewed(spark)
    hot = [r.client_id for r in hot_keys(cn, ["client_id"], Tuning(hot_key_rows=100)).collect()]
    assert hot == [1]
    other = spark.createDataFrame([(1, "a"), (2, "b")], "client_id long, v string")
    joined = skew_join(cn, other, ["client_id"], "left", Tuning(hot_key_rows=100, salt_buckets=8))
    assert joined.count() == cn.count()
    assert joined.where(F.col("client_id") == 1).where(F.col("v") == "a").count() == 300


def test_salted_matching_equals_broadcast_matching(spark):
    news, cn, kw, users = _skewed(spark)
    salted = Tuning(broadcast_max_rows=0, broadcast_max_bytes=0, hot_key_rows=100, salt_buckets=8)
    plan = match_ops.keyword_hits(cn, news, kw, tuning=salted)._jdf.queryExecution().executedPlan().toString()
    assert "_salt" in plan
    for fn in (match_ops.keyword_hits, match_ops.matched_assignments):
        a = sorted(map(tuple, fn(cn, news, kw).collect()))
        b = sorted(map(tuple, fn(cn, news, kw, tuning=salted).collect()))
        assert a == b and a
    a = sorted(map(tuple, feed_ops.feed_totals(users, cn, news, kw).collect()))
    b = sorted(map(tuple, feed_ops.feed_totals(users, cn, news, kw, tuning=salted).collect()))
    assert a == b


def test_terms_travel_in_groups_not_one_by_one(spark):
    kw = match_ops.match_keywords(spark.createDataFrame(
        [(i, 1 if i < 90 else 2, None, f"t{i}", None, False) for i in range(100)], SCHEMAS["keywords"]))
    groups = match_ops.term_groups(kw, Tuning(terms_per_group=30)).collect()
    assert [r.client_id for r in groups].count(1) <= 3 and [r.client_id for r in groups].count(2) == 1
    assert sorted(t.keyword_id for r in groups for t in r.terms) == list(range(100))


def test_rows_without_a_key_are_spread(spark):
    big = spark.createDataFrame([(None, i) for i in range(200)] + [(1, 1000)], "k long, v long")
    other = spark.createDataFrame([(1, "a"), (None, "b")], "k long, w string")
    rows = skew_join(big, other, ["k"], "left", Tuning(hot_key_rows=1000, salt_buckets=8))
    assert rows.count() == 201 and [r.w for r in rows.where("w is not null").collect()] == ["a"]


def test_tuning_overrides_from_the_session(spark):
    from sintonia.config import DEFAULT, effective
    from sintonia.operators.joins import fits_broadcast
    small = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    assert fits_broadcast(small)
    spark.conf.set("spark.sintonia.broadcastMaxRows", "2")
    try:
        assert effective(DEFAULT, spark).broadcast_max_rows == 2
        assert not fits_broadcast(small)
        assert fits_broadcast(small, Tuning(broadcast_max_rows=5))
    finally:
        spark.conf.unset("spark.sintonia.broadcastMaxRows")
    assert fits_broadcast(small)
