"""Bulk appends, upserts and deletions."""

import datetime

import pytest
from pyspark.sql import functions as F

from sintonia.operators import maintenance as maint
from sintonia.plans import maintenance as plans
from sintonia.sources.schemas import SCHEMAS


def test_append_if_absent_first_wins_and_keys_ignore_case_and_trailing_spaces(spark):
    users = spark.createDataFrame([(1, "Ana", False), (2, "Luis", True)], "id long, name string, is_deleted boolean")
    batch = spark.createDataFrame([("ana", 1), ("Eva", 2), ("Eva", 3), ("luis  ", 4), (" Eva", 5)],
                                  "name string, seq long")
    out = sorted(map(tuple, maint.append_if_absent(users, batch, "name", "seq").collect()))
    assert out == [(1, "Ana", False), (2, "Luis", True), (3, "Eva", False), (4, " Eva", False)]


def test_update_by_key_stores_nulls_and_last_change_wins(spark):
    table = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "id long, name string, description string")
    changes = spark.createDataFrame([(1, 1, "tmp", "tmp"), (2, 1, "A", None), (3, 99, "z", "z")],
                                    "seq long, id long, name string, description string")
    out = sorted(map(tuple, maint.update_by_key(table, changes, ["name", "description"], "seq").collect()))
    assert out == [(1, "A", None), (2, "b", "y")]


def test_soft_delete_is_idempotent_and_reports_missing(spark):
    kw = spark.createDataFrame([(1, False), (2, None), (3, True), (4, False)], "id long, is_deleted boolean")
    ids = spark.createDataFrame([(2,), (4,), (9,), (None,)], "id long")
    once = maint.soft_delete(kw, ids)
    twice = maint.soft_delete(once, ids)
    assert sorted(map(tuple, once.collect())) == [(1, False), (2, True), (3, True), (4, True)]
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
    assert [r.id for r in maint.missing_ids(kw, ids).collect()] == [9]


def test_cascade_flags_clients_and_their_keywords_only(spark):
    clients = spark.createDataFrame([(1, "A", False), (2, "B", None)], "id long, name string, is_deleted boolean")
    kw = spark.createDataFrame([(10, 1, False), (11, 2, None), (12, None, False)],
                               "id long, client_id long, is_deleted boolean")
    c, k = maint.soft_delete_cascade(clients, kw, spark.createDataFrame([(2,)], "id long"))
    assert sorted((r.id, r.is_deleted) for r in c.collect()) == [(1, False), (2, True)]
    assert sorted((r.id, r.is_deleted) for r in k.collect()) == [(10, False), (11, True), (12, False)]


def test_hard_delete(spark):
    t = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    out = maint.hard_delete(t, spark.createDataFrame([(2,), (7,)], "id long"))
    assert sorted(r.id for r in out.collect()) == [1, 3]


def test_online_post_checks_in_order(spark):
    rows = [
        (1, "5", "ok", "cuerpo", "http://x", "Medio", "2024-02-28"),
        (2, "x5", "ok", "cuerpo", None, None, "2024-02-28"),
        (3, "5", "t" * 256, None, None, None, None),
        (4, None, None, None, None, None, None),
        (5, "5", None, "b" * 3999 + "😀", None, None, None),
        (6, "5", None, "b", "l" * 501, None, None),
        (7, "5", None, "b", None, "m" * 256, None),
        (8, "5", None, "b", None, None, "2024-02-30"),
        (9, "-3", "😀" * 127, "b", None, None, None),
    ]
    raw = spark.createDataFrame(rows, "post_id long, outlet_id string, title string, body string, link string, "
                                      "outlet_label string, published_on string")
    table = spark.createDataFrame([], SCHEMAS["online_news"])
    report, new_table, quarantine = maint.ingest_online_news(table, raw, datetime.datetime(2025, 1, 15, 10, 30))
    got = {r.post_id: (r.accepted, r.error, r.char_count) for r in report.collect()}
    assert got == {1: (True, None, 6), 2: (False, "outlet_id", None), 3: (False, "title", None),
                   4: (False, "body", None), 5: (False, "body", None), 6: (False, "link", None),
                   7: (False, "outlet_label", None), 8: (False, "published_on", None), 9: (True, None, 1)}
    stored = new_table.orderBy("id").collect()
    assert [(r.id, r.outlet_id, r.char_count) for r in stored] == [(1, 5, 6), (2, -3, 1)]
    assert stored[0].uploaded_at == datetime.datetime(2025, 1, 15, 10, 30)
    assert quarantine.count() == 7


def test_register_fragments_clock_times(spark):
    req = spark.createDataFrame([(1, 1, 5, 7, 5, 7, 10, "d", "u"), (2, 2, 5, 23, 58, 23, 63, "d", "u"),
                                 (3, 3, 5, 24, 0, 24, 5, "d", "u")],
                                "request_id long, news_id long, slot_id long, start_hour int, start_minute int, "
                                "end_hour int, end_minute int, description string, clip_url string")
    frags = spark.createDataFrame([(41, None, None, None, None, None, None, None, None, None)], SCHEMAS["fragments"])
    now = datetime.datetime(2025, 1, 15, 10, 30)
    registered, table = maint.register_fragments(frags, req, now)
    got = {r.request_id: (r.start_time, r.end_time, r.aired_on) for r in registered.collect()}
    assert got == {1: ("07:05:00", "07:10:00", datetime.date(2025, 1, 15)), 2: ("23:58:00", None, now.date()),
                   3: (None, None, now.date())}
    assert sorted(r.id for r in table.collect()) == [41, 42, 43, 44]


def test_append_with_children_passes_new_ids(spark):
    programs = spark.createDataFrame([(5, "p", 1, "d", False)], SCHEMAS["programs"])
    rates = spark.createDataFrame([(1, 5, 10.0)], SCHEMAS["rates"])
    batch = spark.createDataFrame([(9, "nuevo", 2, None, 100.0), (3, "otro", 1, "x", 50.0)],
                                  "source_id long, name string, outlet_id long, description string, rate double")
    numbered, new_programs, children = maint.append_with_children(
        programs, batch, [F.col("source_id").asc()],
        {"rates": (rates, {"outlet_id": F.col("outlet_id"), "program_id": F.col("new_id"), "rate": F.col("rate")})})
    assert sorted((r.source_id, r.new_id) for r in numbered.collect()) == [(3, 6), (9, 7)]
    assert sorted(map(tuple, children["rates"].collect())) == [(1, 5, 10.0), (1, 6, 50.0), (2, 7, 100.0)]
    assert {r.id: r.is_deleted for r in new_programs.collect()} == {5: False, 6: False, 7: False}


def test_page_checks(spark):
    from sintonia.operators.alerts import check_page
    with pytest.raises(ValueError):
        check_page(0)


def test_new_filters_are_linked_to_their_clients(spark, tmp_path):
    filters = spark.createDataFrame([(4, "old", None, False)], "id long, name string, description string, is_deleted boolean")
    links = spark.createDataFrame([(1, 4), (None, 4)], "client_id long, filter_id long")
    batch = spark.createDataFrame([(2, "b", None, 9), (1, "a", "x", 8), (3, "c", None, None)],
                                  "source_id long, name string, description string, client_id long")
    new = plans.add_filters_for_clients(spark, filters, links, batch, str(tmp_path / "out"))
    assert sorted(map(tuple, new.collect())) == [
        (5, 1, "a", 8, "x", False), (6, 2, "b", 9, None, False), (7, 3, "c", None, None, False)]
    written = spark.read.parquet(str(tmp_path / "out" / "filters"))
    assert {r["id"]: r["is_deleted"] for r in written.collect()} == {4: False, 5: False, 6: False, 7: False}
    linked = spark.read.parquet(str(tmp_path / "out" / "client_filters"))
    assert sorted(map(str, map(tuple, linked.collect()))) == ["(1, 4)", "(8, 5)", "(9, 6)", "(None, 4)"]
