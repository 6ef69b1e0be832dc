"""Distributed row numbers and dense ids agree with a single-task computation."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from sintonia.operators.maintenance import append_rows, with_dense_ids
from sintonia.operators.ranking import grouped_row_number, top_ranks


def _single_task_numbering(df, group, order):
    w = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w))


def test_hot_group_is_numbered_like_a_window(spark):
    # One group holds most rows, the way one user or directory can dominate.
    rows = [(1 if i % 4 else i % 7, i, None if i % 13 == 0 else i % 5) for i in range(400)]
    df = spark.createDataFrame(rows, "g long, id long, t long")
    order = [F.col("t").desc_nulls_last(), F.col("id").desc()]
    got = sorted(map(tuple, grouped_row_number(df, ["g"], order, slices=7).select("g", "id", "rank").collect()))
    want = sorted(map(tuple, _single_task_numbering(df, ["g"], order).select("g", "id", "rank").collect()))
    assert got == want


def test_global_numbering_and_null_groups(spark):
    df = spark.createDataFrame([(None if i % 3 == 0 else i % 2, i) for i in range(50)], "g long, id long")
    got = sorted(map(tuple, grouped_row_number(df, ["g"], [F.col("id").asc()], slices=5)
                     .select("g", "id", "rank").collect()), key=repr)
    want = sorted(map(tuple, _single_task_numbering(df, ["g"], [F.col("id").asc()]).select("g", "id", "rank").collect()),
                  key=repr)
    assert got == want
    glob = grouped_row_number(df, [], [F.col("id").desc()], slices=4).select("id", "rank").collect()
    assert sorted((r.id, r.rank) for r in glob) == [(i, 50 - i) for i in range(50)]


def test_top_ranks_window_and_deep_pages(spark):
    df = spark.createDataFrame([(i % 3, i) for i in range(90)], "g long, id long")
    got = top_ranks(df, ["g"], [F.col("id").desc()], 21, 25).collect()
    assert len(got) == 15 and all(21 <= r.rank <= 25 for r in got)
    spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", "10")
    try:
        deep = top_ranks(df, ["g"], [F.col("id").desc()], 21, 25).collect()
    finally:
        spark.conf.unset("spark.sql.optimizer.windowGroupLimitThreshold")
    assert sorted(map(tuple, deep)) == sorted(map(tuple, got))


@settings(max_examples=15, deadline=None)
@given(st.integers(min_value=0, max_value=60), st.integers(min_value=1, max_value=9),
       st.integers(min_value=0, max_value=5))
def test_dense_ids_unique_under_any_partitioning(spark, n_new, parts, existing):
    table = spark.createDataFrame([(i + 1, f"t{i}", False) for i in range(existing)],
                                  "id long, term string, is_deleted boolean")
    rows = spark.createDataFrame([(f"n{i}", 1000 - i) for i in range(n_new)], "term string, seq long").repartition(parts)
    new = with_dense_ids(table, rows, [F.col("seq").asc()])
    ids = sorted(r.id for r in new.collect())
    assert ids == list(range(existing + 1, existing + n_new + 1))
    out = append_rows(table, rows, [F.col("seq").asc()]).collect()
    assert len({r.id for r in out}) == existing + n_new
    # The lowest seq gets the first new id.
    if n_new:
        first = min((r for r in new.collect()), key=lambda r: r.id)
        assert first.seq == 1000 - (n_new - 1)


def test_numbering_is_consistent_when_range_bounds_are_sampled(spark):
    # Enough rows that Spark samples range bounds instead of reading every key.
    df = spark.range(0, 30000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7919 % 100003).alias("k"))
    order = [F.col("k").desc()]
    got = grouped_row_number(df, ["g"], order, slices=16)
    want = _single_task_numbering(df, ["g"], order)
    assert got.count() == 30000
    assert got.join(want.withColumnRenamed("rank", "want"), ["g", "k"]).where("rank != want").count() == 0


def test_neighbors_match_lag_and_lead(spark):
    from sintonia.operators.ranking import grouped_neighbors
    rows = [(None if i % 17 == 0 else ("hot" if i % 3 else f"d{i % 5}"), f"n{i:04d}") for i in range(600)]
    df = spark.createDataFrame(rows, "g string, v string")
    got = sorted(map(tuple, grouped_neighbors(df, ["g"], [F.col("v").asc()], "v", slices=9)
                     .select("g", "v", "position", "prev_value", "next_value").collect()), key=repr)
    w = Window.partitionBy("g").orderBy("v")
    want = sorted(map(tuple, df.select("g", "v", F.row_number().over(w).cast("long"), F.lag("v").over(w),
                                       F.lead("v").over(w)).collect()), key=repr)
    assert got == want


def test_empty_inputs(spark):
    from sintonia.operators.ranking import grouped_neighbors
    from sintonia.operators import alerts as alert_ops
    from sintonia.sources.schemas import SCHEMAS
    empty = spark.createDataFrame([], "g long, v string")
    assert grouped_row_number(empty, ["g"], [F.col("v").asc()]).count() == 0
    assert grouped_neighbors(empty, ["g"], [F.col("v").asc()], "v").count() == 0
    table = spark.createDataFrame([], "id long, term string, is_deleted boolean")
    rows = spark.createDataFrame([("x", 1)], "term string, seq long")
    assert [tuple(r) for r in append_rows(table, rows, [F.col("seq")]).collect()] == [(1, "x", False)]
    none = {name: spark.createDataFrame([], SCHEMAS[name]) for name in ("alerts", "radio_news", "outlets")}
    assert alert_ops.alert_digest_all_pages(none["alerts"], none["radio_news"], none["outlets"]).count() == 0
