"""Physical plans of the heavy jobs have the intended shape."""

import datetime

from sintonia.operators.alerts import aired_between
from sintonia.plans import feed
from sintonia.sources.tables import Tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_feed_plan_has_no_cartesian_product_or_python(spark, data_dir):
    plan = _plan(feed.news_feed(spark, f"{data_dir}/sf0.01"))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan
    assert "WindowGroupLimit" in plan


def test_date_range_is_pushed_into_the_scan(spark, data_dir):
    news = Tables(spark, f"{data_dir}/sf0.01").radio_news
    df = aired_between(news, datetime.date(2024, 3, 1), datetime.date(2024, 3, 31))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(aired_at), GreaterThanOrEqual(aired_at," in plan


def test_keyword_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(feed.keyword_hits(spark, f"{data_dir}/sf0.01"))
    assert "ReadSchema: struct<client_id:bigint,news_id:bigint>" in plan
    assert "near_term" not in plan
