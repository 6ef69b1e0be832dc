"""Reading by declared schema, snapshots and JSON export round trips."""

import json
import tempfile

import pytest

from sintonia.plans.feed import export_feed_json, news_feed
from sintonia.plans.maintenance import snapshot_tables
from sintonia.sources.schemas import MONITORING_TABLES, SCHEMAS
from sintonia.sources.sinks import write_snapshot
from sintonia.sources.tables import read_table


def test_snapshot_round_trip_keeps_rows(spark, data_dir):
    root = f"{data_dir}/odd"
    out = tempfile.mkdtemp(prefix="run-snapshot-") + "/snap"
    counts = {r.table_name: r.row_count for r in snapshot_tables(spark, root, out).collect()}
    for name in MONITORING_TABLES:
        original = read_table(spark, root, name)
        assert counts[name] == original.count()
    news_back = spark.read.parquet(f"{out}/radio_news")
    assert "snapshot_date" in news_back.columns
    back = write_snapshot(read_table(spark, root, "alerts"), "alerts", tempfile.mkdtemp(prefix="run-") + "/a")
    assert sorted(map(repr, back.collect())) == sorted(map(repr, read_table(spark, root, "alerts").collect()))


def test_write_refuses_existing_path(spark, data_dir):
    out = tempfile.mkdtemp(prefix="run-snapshot-")
    with pytest.raises(Exception):
        snapshot_tables(spark, f"{data_dir}/sf0.001", out, names=("outlets",)).collect()
        snapshot_tables(spark, f"{data_dir}/sf0.001", out, names=("outlets",)).collect()


def test_declared_schema_rejects_type_drift(spark):
    folder = tempfile.mkdtemp(prefix="run-drift-")
    spark.createDataFrame([("uno", "x", True)], "id string, name string, is_deleted boolean") \
        .write.parquet(f"{folder}/outlets.parquet")
    with pytest.raises(Exception):
        read_table(spark, folder, "outlets").collect()
    assert read_table(spark, folder, "outlets").schema == SCHEMAS["outlets"]


def test_json_export_round_trip(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    out = tempfile.mkdtemp(prefix="run-json-") + "/feed"
    exported = export_feed_json(spark, root, out).collect()
    feed_rows = {(r.user_id, r.rank): r.asDict() for r in news_feed(spark, root).collect()}
    assert len(exported) == len(feed_rows)
    for r in exported:
        obj = json.loads(r.json)
        want = feed_rows[(r.user_id, r.rank)]
        assert set(obj) == set(want)
        for k, v in want.items():
            if k == "aired_at":
                assert (obj[k] is None) == (v is None)
                if v is not None:
                    assert obj[k].startswith(v.strftime("%Y-%m-%dT%H:%M:%S"))
            else:
                assert obj[k] == v
