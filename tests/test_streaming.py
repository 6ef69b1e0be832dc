"""Incremental jobs resume after a stop and end equal to their batch counterparts."""

import datetime
import os
import tempfile

from pyspark.sql import functions as F

from sintonia.config import Tuning
from sintonia.operators import alerts as alert_ops
from sintonia.operators import feed as feed_ops
from sintonia.operators import matching as match_ops
from sintonia.sources import versions
from sintonia.sources.schemas import SCHEMAS
from sintonia.streaming import jobs

T0 = datetime.datetime(2024, 5, 1, 8, 0)


def _stories(spark):
    rows = []
    for i in range(1, 31):
        body = ["el sol brilla", "lluvia", None, "SOL y luna", "nada"][i % 5]
        rows.append((i, f"Nota {i}", body, i % 3, T0 + datetime.timedelta(hours=i), T0 + datetime.timedelta(days=i % 4),
                     30.0, None, None, None))
    return spark.createDataFrame(rows, SCHEMAS["radio_news"])


def _static(spark):
    cn = spark.createDataFrame([(c, n) for n in range(1, 31) for c in (1, 2) if (n + c) % 3] + [(1, 1)],
                               "client_id long, news_id long")
    kw = spark.createDataFrame([(1, 1, None, "sol", None, False), (2, 2, None, "luna", None, True),
                                (3, 2, None, "s_l", None, None), (4, 1, None, None, None, False)], SCHEMAS["keywords"])
    uc = spark.createDataFrame([(7, 1), (7, 2), (8, 2), (9, 3)], "user_id long, client_id long")
    return cn, kw, uc


def _run_twice(spark, df, key, schema, start):
    scratch = tempfile.mkdtemp(prefix="run-stream-")
    slices = sorted(r[0] for r in df.select(key).distinct().collect())
    half = len(slices) // 2
    for part in (slices[:half], slices[half:]):
        for k in part:
            df.where(F.col(key) == k).write.parquet(f"{scratch}/in/{k}")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in/*")
        start(stream, scratch).awaitTermination()
    return scratch


def test_keyword_hits_stream_equals_batch(spark):
    stories = _stories(spark)
    cn, kw, _ = _static(spark)
    staged = stories.withColumn("day", F.dayofmonth("uploaded_at"))
    scratch = _run_twice(spark, staged, "day", SCHEMAS["radio_news"],
                         lambda s, d: jobs.start_keyword_hits(s, cn, kw, f"{d}/out", f"{d}/ck"))
    got = sorted(map(tuple, spark.read.parquet(f"{scratch}/out").collect()))
    want = sorted(map(tuple, match_ops.keyword_hits(cn, stories, kw).select(
        "client_id", "news_id", "keyword_id", "term").collect()))
    assert got == want and len(got) == len(set(got))


def test_feed_totals_stream_equals_batch(spark):
    stories = _stories(spark)
    cn, kw, uc = _static(spark)
    staged = stories.withColumn("day", F.dayofmonth("uploaded_at"))
    scratch = _run_twice(spark, staged, "day", SCHEMAS["radio_news"],
                         lambda s, d: jobs.start_feed_totals(s, uc, cn, kw, f"{d}/out", f"{d}/ck"))
    got = sorted(map(tuple, jobs.read_feed_totals(spark, f"{scratch}/out", uc).collect()))
    want = sorted(map(tuple, feed_ops.feed_totals(uc, cn, stories, kw).collect()))
    assert got == want


def test_alert_latest_stream_with_late_alerts(spark):
    rows = [(i, i % 7, ["Sol", "sol ", None, "sol"][i % 4], T0 - datetime.timedelta(days=i % 5), None)
            for i in range(1, 41)]
    alerts = spark.createDataFrame(rows, SCHEMAS["alerts"])
    staged = alerts.withColumn("chunk", F.floor(F.col("id") / 10))
    scratch = _run_twice(spark, staged, "chunk", SCHEMAS["alerts"],
                         lambda s, d: jobs.start_alert_latest(s, f"{d}/out", f"{d}/ck"))
    got = sorted(map(repr, jobs.read_alert_latest(spark, f"{scratch}/out").collect()))
    want = sorted(map(repr, alert_ops.first_alert_per_keyword(alerts).collect()))
    assert got == want


def test_merge_is_idempotent(spark):
    stories = _stories(spark)
    cn, kw, _ = _static(spark)
    early = stories.where(F.col("id") <= 15)
    late = stories.where(F.col("id") > 15)
    stored = match_ops.matched_assignments(cn, early, kw)
    batch = match_ops.matched_assignments(cn, late, kw)
    once = jobs.merge_matched_assignments(stored, batch)
    twice = jobs.merge_matched_assignments(once, batch)
    full = sorted(map(tuple, match_ops.matched_assignments(cn, stories, kw).collect()))
    assert sorted(map(tuple, once.collect())) == full == sorted(map(tuple, twice.collect()))


def test_assignments_that_arrive_after_their_story_are_matched_once(spark):
    root = tempfile.mkdtemp(prefix="run-live-")
    stories = _stories(spark)
    cn, kw, _ = _static(spark)

    def folder(name):
        return f"{root}/{name}"

    def now(name):
        return lambda: spark.read.schema(SCHEMAS[name]).parquet(folder(name))

    def run():
        streams = [spark.readStream.schema(SCHEMAS[n]).parquet(folder(n)) for n in ("radio_news", "client_news")]
        for query in jobs.start_live_hits(*streams, now("radio_news"), now("client_news"), lambda: kw,
                                          folder("hits"), folder("ck")):
            query.awaitTermination()
        return sorted(map(tuple, jobs.read_live_hits(spark, folder("hits")).collect()))

    stories.where("id <= 20").write.parquet(folder("radio_news"))
    cn.where("news_id % 2 = 0").write.parquet(folder("client_news"))
    first = run()
    stories.where("id > 20").write.mode("append").parquet(folder("radio_news"))
    cn.where("news_id % 2 = 1").write.mode("append").parquet(folder("client_news"))
    second = run()
    want = match_ops.keyword_hits(cn, stories, kw).select("client_id", "news_id", "keyword_id", "term")
    assert second == sorted(map(tuple, want.collect()))
    assert first and any(n <= 20 and n % 2 for _, n, *_ in second)


def test_keywords_too_many_to_copy_give_the_same_hits(spark):
    cn, kw, _ = _static(spark)
    small = Tuning(broadcast_max_rows=0, hot_key_rows=3, salt_buckets=4, terms_per_group=1)
    got, want = [sorted(map(tuple, jobs.stream_hits(_stories(spark), cn, kw, t).collect())) for t in (small, Tuning())]
    assert got == want and got


def test_only_complete_versions_are_read(spark):
    path = tempfile.mkdtemp(prefix="run-versions-") + "/t"
    assert versions.read_version(spark, path, "id long").count() == 0
    assert versions.write_version(spark.range(3), path) == 1
    os.makedirs(f"{path}/v2")
    assert versions.read_version(spark, path, "id long").count() == 3
    assert versions.write_version(spark.range(5), path) == 3
    assert versions.read_version(spark, path, "id long").count() == 5
