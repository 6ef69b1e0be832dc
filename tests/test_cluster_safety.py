"""Behaviour that only shows on clusters or with empty and very large tables."""

import pytest
from pyspark.sql import functions as F

from sintonia.config import Tuning
from sintonia.operators.joins import fits_broadcast
from sintonia.operators.matching import user_matches
from sintonia.sources.schemas import SCHEMAS
from sintonia.sources.sinks import write_snapshot


def test_empty_tables_survive_a_snapshot(spark, tmp_path):
    for name, schema in SCHEMAS.items():
        back = write_snapshot(spark.createDataFrame([], schema), name, str(tmp_path / name))
        assert back.count() == 0 and back.columns == schema.names


def test_size_check_counts_rows_and_bytes(spark):
    rows = spark.range(1000).select("id", F.lit("x" * 92).alias("s"))
    assert fits_broadcast(rows, Tuning(broadcast_max_rows=1000, broadcast_max_bytes=100_000))
    assert not fits_broadcast(rows, Tuning(broadcast_max_rows=999, broadcast_max_bytes=100_000))
    assert not fits_broadcast(rows, Tuning(broadcast_max_rows=1000, broadcast_max_bytes=99_999))


def test_stories_are_matched_once_when_links_are_many(spark):
    make = lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name])
    story = make("radio_news", [(1, "amber", "dune", 1, None, None, 1.0, None, None, None)])
    matches = user_matches(make("user_clients", [(5, 1), (6, 1)]), make("client_news", [(1, 1)]), story,
                           make("keywords", [(1, 1, None, "dune", None, False)]), tuning=Tuning(broadcast_max_rows=1))
    assert sorted(r["user_id"] for r in matches.collect()) == [5, 6]
    assert "body" not in matches._jdf.queryExecution().toString()
