"""Alert, date-range and rate-card semantics on small hand-built tables."""

import datetime

from sintonia.operators import alerts as alert_ops
from sintonia.operators import catalog as cat
from sintonia.sources.schemas import SCHEMAS

T0 = datetime.datetime(2024, 3, 31, 23, 59, 59)


def test_date_range_includes_the_whole_end_date(spark):
    rows = [(1, "a", "x", 1, T0, T0, 1.0, None, None, None),
            (2, "b", "x", 1, datetime.datetime(2024, 4, 1), T0, 1.0, None, None, None),
            (3, "c", "x", 1, datetime.datetime(2024, 3, 1), T0, 1.0, None, None, None),
            (4, "d", "x", 1, None, T0, 1.0, None, None, None)]
    news = spark.createDataFrame(rows, SCHEMAS["radio_news"])
    outlets = spark.createDataFrame([(1, "Uno", True)], SCHEMAS["outlets"])
    got = alert_ops.news_in_date_range(news, outlets, datetime.date(2024, 3, 1), datetime.date(2024, 3, 31)).collect()
    assert sorted((r.id, r.row_number, r.page, r.outlet_name) for r in got) == [(1, 1, 1, "Uno"), (3, 2, 1, "Uno")]


def test_digest_dedupes_within_a_page_only(spark):
    alerts = spark.createDataFrame([(i, None, "a", datetime.datetime(2024, 1, 1), None) for i in range(1, 13)],
                                   SCHEMAS["alerts"])
    news = spark.createDataFrame([], SCHEMAS["radio_news"])
    outlets = spark.createDataFrame([], SCHEMAS["outlets"])
    assert [r.id for r in alert_ops.alert_digest(alerts, news, outlets, page=1).collect()] == [12]
    assert [r.id for r in alert_ops.alert_digest(alerts, news, outlets, page=2).collect()] == [2]
    pages = {r.page: r.id for r in alert_ops.alert_digest_all_pages(alerts, news, outlets).collect()}
    assert pages == {1: 12, 2: 2}


def test_keywords_differing_in_case_or_space_stay_apart(spark):
    alerts = spark.createDataFrame([(1, 5, "Sol", None, None), (2, 6, "sol", None, None), (3, 7, "sol ", None, None),
                                    (4, 8, None, None, None), (5, 9, None, None, None)], SCHEMAS["alerts"])
    got = {r.keyword: r.id for r in alert_ops.first_alert_per_keyword(alerts).collect()}
    assert got == {"Sol": 1, "sol": 2, "sol ": 3, None: 5}


def test_rate_card_multiplies_rates_and_audiences(spark):
    programs = spark.createDataFrame([(1, "P1", 10, "d", False), (2, "P2", 10, None, False), (3, "P3", 99, None, False),
                                      (4, "P4", 10, None, None)], SCHEMAS["programs"])
    outlets = spark.createDataFrame([(10, "Onda", True)], SCHEMAS["outlets"])
    rates = spark.createDataFrame([(10, 1, 5.0), (77, 1, 6.0)], SCHEMAS["rates"])
    audiences = spark.createDataFrame([(1, 100.0), (1, 200.0)], SCHEMAS["audiences"])
    rows = sorted(map(tuple, cat.program_rate_card(programs, outlets, rates, audiences).collect()), key=repr)
    assert len([r for r in rows if r[0] == 1]) == 4
    assert [r for r in rows if r[0] == 2] == [(2, "P2", None, "Onda", None, None)]
    assert not [r for r in rows if r[0] in (3, 4)]
