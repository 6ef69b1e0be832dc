import os

import numpy as np
from pyspark.sql import functions as F

from sintonia.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, rank int, score string, id long, v int"


def _plain(rows, k, every):
    """All inner products; ties to the smaller id."""
    good = [(i, np.array(v, float)) for i, v in rows if v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)]
    out = {}
    for i, q in good:
        if i % every == 0:
            ranked = sorted((-float((v * q).sum()), j) for j, v in good if j != i)[:k]
            out[i] = [(j, -s) for s, j in ranked]
    return out


def _got(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


def test_small_and_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0]), (1, None), (2, [0.0, 0.0]), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, [None, 1.0]), (6, []), (8, [1.0, 2.0]),
            (7, [1.0, 2.0]), (9, [-3.0, 1.0]), (10, [100.0, 0.5]), (11, [1e-3, 0.0])] + [(i, [0.5, 0.25]) for i in range(20, 400)]
    vectors = spark.createDataFrame([(i, v, None, None, None, None) for i, v in rows], SCHEMA)
    assert _got(neighbours.nearest(vectors, F.col("vec_id") % 10 == 0, 5)) == _plain(rows, 5, 10)
    few = vectors.where("vec_id < 10")
    assert _got(neighbours.nearest(few, F.col("vec_id") == 0)) == _plain(rows[:10], 20, 10)
    assert neighbours.nearest(vectors.limit(0), F.lit(True)).count() == 0


def test_repeated_rows_and_shorter_vectors_count_once_and_in_full(spark):
    rows = [(i, [float(i % 7), 1.0, float(i)]) for i in range(60)] + [(60, [2.0, 5.0])]
    twice = spark.createDataFrame([(i, v, None, None, None, None) for i, v in rows * 2], SCHEMA)
    want = _plain([(i, v + [0.0] * (3 - len(v))) for i, v in rows], 5, 10)
    assert _got(neighbours.nearest(twice, F.col("vec_id") % 10 == 0, 5)) == want


def test_recall_on_stored_vectors(spark):
    vectors = spark.read.parquet(os.environ["TEST_DATA_DIR"] + "/sf0.1/embeddings.parquet")
    want = _plain([tuple(r) for r in vectors.select("vec_id", "embedding").collect()], 20, 100)
    got = _got(neighbours.nearest(vectors, F.col("vec_id") % 100 == 0))
    hits = sum(len({j for j, _ in want[q]} & {j for j, _ in got[q]}) for q in want)
    assert hits / sum(map(len, want.values())) >= 0.95


def test_chi_square_limit():
    assert abs(neighbours.chi_square_limit(0.95, 8) - 15.507) < 1e-3


def test_queries_go_only_to_near_cells(spark, monkeypatch):
    """Vectors in distant groups: a query's neighbours are all in its own, and few cells are searched."""
    rng = np.random.default_rng(5)
    groups = np.repeat(rng.normal(size=(16, 12)), 200, axis=0)
    vectors = 10 * groups / np.linalg.norm(groups, axis=1)[:, None] + rng.normal(size=groups.shape) / 50
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    monkeypatch.setattr(neighbours, "CELL", 50)
    visits, visited = [], neighbours._visited

    def counted(points, asked, *rest):
        visits.append(asked.count())
        return visited(points, asked, *rest)

    monkeypatch.setattr(neighbours, "_visited", counted)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got, want = _got(neighbours.nearest(table, F.col("vec_id") % 20 == 0)), _plain(rows, 20, 20)
    hits = sum(len({j for j, _ in want[q]} & {j for j, _ in got[q]}) for q in want)
    assert hits >= 0.9 * 20 * len(want)
    assert visits[0] == 160 and visits[1] < 160 * 63 / 5
