"""Hand-worked rows for coverage reports, overlooked alerts, recordings of stories and broken links."""

import datetime as dt

import pytest

from sintonia.config import DEFAULT, Tuning
from sintonia.operators import alerts as alert_ops
from sintonia.operators import archive as arc_ops
from sintonia.operators import maintenance as maint
from sintonia.operators import quality, reports
from sintonia.operators.asof import latest_before
from sintonia.plans import coverage
from sintonia.sources.schemas import SCHEMAS

STORY = ("id long, title string, body string, aired_at timestamp_ntz, outlet_id long, slot_id long, audio_path string, "
         "audio_url string")
KEYWORD = "id long, client_id long, term string, is_deleted boolean"
NOW = dt.datetime(2025, 1, 15, 10, 30)


def at(day, hour=0, minute=0):
    return dt.datetime(2024, 3, day, hour, minute)


def story(i, body, aired=None, slot=None, url=None):
    return (i, None, body, aired, 1, slot, f"p{i}", url)


def test_surges_compare_with_the_seven_dates_before(spark):
    days = {1: 1, 2: 2, 3: 9, 4: 9, 5: 10, 6: 17, 7: None}
    stories = spark.createDataFrame([story(i, "agua", d and at(d, 23, 59)) for i, d in days.items()], STORY)
    news = spark.createDataFrame([(1, i) for i in days] * 2 + [(1, 99), (2, 1)], "client_id long, news_id long")
    words = spark.createDataFrame([(1, 1, "AGUA", True), (2, 1, "agu", False), (3, 2, "vino", False)], KEYWORD)
    got = sorted(map(tuple, reports.coverage_surges(news, stories, words).collect()))
    day = lambda d: dt.date(2024, 3, d)
    assert got == [(1, day(1), 1, 0.0), (1, day(2), 1, pytest.approx(1 / 7)), (1, day(9), 2, pytest.approx(1 / 7)),
                   (1, day(10), 1, pytest.approx(2 / 7)), (1, day(17), 1, pytest.approx(1 / 7))]


def test_programme_coverage_uses_the_rate_card_only(spark):
    slots = {1: 10, 2: 10, 3: 11, 4: 12, 5: 13, 6: None}
    stories = spark.createDataFrame([story(i, "agua", slot=s) for i, s in slots.items()], STORY)
    news = spark.createDataFrame([(1, i) for i in slots], "client_id long, news_id long")
    words = spark.createDataFrame([(1, 1, "agua", None)], KEYWORD)
    programs = spark.createDataFrame([(10, "Día", 1, False), (11, "Baja", 1, True), (12, "Sin emisora", 97, False)],
                                     "id long, name string, outlet_id long, is_deleted boolean")
    rates = spark.createDataFrame([(1, 10, 5.0), (1, 10, 5.0), (2, 10, 8.0), (1, 10, None), (1, 11, 3.0), (1, 12, 3.0), (1, 13, 2.0)],
                                  "outlet_id long, program_id long, rate double")
    outlets = spark.createDataFrame([(1,)], "id long")
    got = {tuple(r) for r in reports.programme_coverage(news, stories, words, programs, outlets, rates).collect()}
    off = (None,) * 4
    assert got == {(1, 10, "Día", 1, 2, 5.0, 8.0, 10.0, 16.0), (1, 11, "Baja", 1, 1, *off), (1, 12, "Sin emisora", 97, 1, *off),
                   (1, 13, None, None, 1, *off), (1, None, None, None, 1, *off)}


@pytest.mark.parametrize("tuning", [DEFAULT, Tuning(broadcast_max_rows=0, hot_key_rows=1, salt_buckets=3)])
def test_alerts_are_raised_once_per_story_and_term(spark, tuning):
    stories = spark.createDataFrame([story(1, "agua fria y vino"), story(2, "agua  y pan"), story(3, "agua")], STORY)
    news = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (2, 1), (9, 3)], "client_id long, news_id long")
    words = spark.createDataFrame([
        (5, 1, "AGUA", False), (4, 1, "Agua  ", False), (6, 2, "agua", False), (7, 2, "v_no", False), (8, 1, "pan", True),
        (9, 1, "pan", None), (10, 1, "  ", False), (11, 1, None, False)], KEYWORD)
    alerts = spark.createDataFrame([(70, 1, "V_NO ", None, None), (71, None, "agua", None, None)], SCHEMAS["alerts"])
    new = alert_ops.missing_alerts(alerts, news, stories, words, NOW, tuning)
    rows = sorted(map(tuple, new.select("news_id", "keyword", "raised_at", "audio_path").collect()))
    # In story 1 the term with two spaces at its end does not occur, so keyword 5 is the lowest.
    assert rows == [(1, "AGUA", NOW, "p1"), (2, "Agua  ", NOW, "p2")]
    assert sorted(r["id"] for r in new.collect()) == [72, 73]
    assert alert_ops.missing_alerts(alerts.unionByName(new), news, stories, words, NOW, tuning).count() == 0


def test_new_ids_are_dense_and_follow_the_highest(spark):
    table = spark.createDataFrame([(5,), (41,)], "id long")
    new = maint.with_new_ids(table, spark.range(1000).selectExpr("id as v").repartition(7, "v"))
    assert sorted(r["id"] for r in new.collect()) == list(range(42, 1042))
    assert [r["id"] for r in maint.with_new_ids(table.limit(0), spark.createDataFrame([("a",)], "v string")).collect()] == [1]


def test_jobs_write_the_extended_tables(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    stored = lambda name: spark.read.parquet(f"{root}/{name}.parquet").count()
    raised = coverage.raise_alerts(spark, root, NOW, str(tmp_path / "a"))
    assert raised.columns == ["id", "news_id", "keyword", "raised_at", "audio_path"]
    assert spark.read.parquet(str(tmp_path / "a" / "alerts")).count() == stored("alerts") + raised.count()
    named = coverage.assign_named_stories(spark, root, str(tmp_path / "n"))
    assert spark.read.parquet(str(tmp_path / "n" / "client_news")).count() == stored("client_news") + named.count()


def test_the_latest_event_is_carried_across_slices(spark):
    events = [(g, t, f"{g}{t}") for g in "ab" for t in range(0, 1000, 90)] + [("a", None, "x"), (None, 5, "y")]
    rows = [(k, "aab"[k % 3], k - 20) for k in range(900)] + [(901, None, 5), (902, "a", None), (903, "c", 5), (904, "a", 10**6)]
    got = latest_before(spark.createDataFrame(rows, "k long, g string, t long"),
                        spark.createDataFrame(events, "g string, t long, name string"), "g", "t", slices=13)
    want = {k: max(((et, n) for eg, et, n in events if eg == g and None not in (eg, et, t) and et <= t), default=None)
            for k, g, t in rows}
    assert {r["k"]: r["latest"] and tuple(r["latest"]) for r in got.collect()} == want


def test_recordings_of_stories(spark):
    paths = ["/emisora-1/202403/05/100000-1.mp3", "/emisora-1/202403/05/100000-0.mp3", "/emisora-1/202403/05/110000-1.mp3",
             "/emisora-1/202403/05/110000-1.MP3", "/emisora-1/202402/30/100000.mp3", "/emisora-1/202403/05/106000.mp3",
             "/emisora-1/202403/05/Fragmentos/103000.mp3", "/emisora-2/202403/04/235959.mp3", "/2024/03/canal-1/05/100000.mp4"]
    listing = spark.createDataFrame([(p, p.rsplit("/", 1)[1], 1) for p in paths], "path string, name string, size long")
    url = "https://host.invalid/radio/emisora-{}/202403/05/x.mp3"
    stories = spark.createDataFrame([
        story(1, "", at(5, 10, 59), url=url.format(1)), story(2, "", at(5, 11), url=url.format(1)), story(3, "", at(5, 9), url=url.format(1)),
        story(4, "", at(5), url=url.format(2)), story(5, "", None, url=url.format(1)), story(6, "", at(5), url=None),
        story(7, "", at(5, 12), url=url.format(3)), story(8, "", at(5, 12), url="/audio/x.mp3")], STORY)
    got = {r["news_id"]: tuple(r)[1:] for r in arc_ops.story_recordings(stories, listing).collect()}
    assert got == {1: ("emisora-1", paths[1], at(5, 10), 3540), 2: ("emisora-1", paths[2], at(5, 11), 0),
                   3: ("emisora-1", None, None, None), 4: ("emisora-2", paths[7], dt.datetime(2024, 3, 4, 23, 59, 59), 1),
                   5: ("emisora-1", None, None, None), 6: (None,) * 4, 7: ("emisora-3", None, None, None), 8: (None,) * 4}


def test_broken_links_of_empty_and_repeated_rows(spark):
    rows = {"client_news": [(1, 5), (1, 5), (8, None), (8, 6)], "client_accounts": [(1, "a", True)]}
    tables = {name: spark.createDataFrame(rows.get(name, []), SCHEMAS[name]) for name in SCHEMAS}
    got = {tuple(r)[:2]: tuple(r)[2:] for r in quality.broken_links(tables).collect()}
    assert len(got) == 12
    assert got.pop(("client_news", "client_id")) == ("client_accounts", 4, 0, 2, 1)
    assert got.pop(("client_news", "news_id")) == ("radio_news", 4, 1, 3, 2)
    assert {counts[1:] for counts in got.values()} == {(0, 0, 0, 0)}
