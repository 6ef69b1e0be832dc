"""Approximate nearest neighbours by stable projections and a kd-tree.

Vectors are projected onto ``WIDTH`` random Gaussian directions. For two vectors at distance
``d``, the squared distance of their projections is ``d * d`` times a chi-square variable with
``WIDTH`` degrees of freedom. A search takes vectors in the order of their projected distance,
compares the original ones, and stops once any nearer vector would have shown up by now with
probability ``CERTAINTY``.

A kd-tree over the projections, fitted on a bounded sample, deals all rows to cells. A query first
searches its own cell. The neighbours found there tell how far others can be, so it goes on only to
cells that are near enough. On data with structure these are few, however large the table is.

The largest inner product is turned into the smallest distance by one more coordinate that
makes all vectors equally long.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sintonia.llm.frames import saved

WIDTH = 16
CERTAINTY = 0.9
#: Rows of a cell that a task searches at once; larger cells are searched in parts.
CELL = 8_192
#: The tree has at most 2**MAX_DEPTH cells and is fitted on about SAMPLE rows for each.
MAX_DEPTH, SAMPLE = 14, 16
QUERY_BLOCK = 4_096
FOUND = "query_id long, vec_id long, score double"


def chi_square_limit(certainty: float = CERTAINTY, degrees: int = WIDTH) -> float:
    """The value that a chi-square variable with an even number of degrees stays below."""
    below = lambda x: 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(degrees // 2))
    low, high = 0.0, 1000.0
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < certainty else (low, middle)
    return high


LIMIT = chi_square_limit()


class Tree:
    """A kd-tree of 2**depth cells: the direction and place of each split, level by level."""

    def __init__(self, points: np.ndarray, depth: int):
        self.depth, self.directions, self.places, groups = depth, [], [], [points]
        for _ in range(depth):
            halves = []
            for group in groups:
                widest = int(np.ptp(group, axis=0).argmax()) if len(group) else 0
                place = self.gap(np.sort(group[:, widest]))
                above = group[:, widest] > place
                halves += [group[~above], group[above]]
                self.directions.append(widest)
                self.places.append(place)
            groups = halves
        self.directions, self.places = np.array(self.directions, int), np.array(self.places)

    @staticmethod
    def gap(values: np.ndarray) -> float:
        """The middle of the widest gap near the median, so that splits spare groups of vectors."""
        middle = values[int(0.4 * len(values)):int(0.6 * len(values)) + 2]
        if len(middle) < 2:
            return float(middle[0]) if len(middle) else 0.0
        at = int(np.diff(middle).argmax())
        return float(middle[at] + middle[at + 1]) / 2

    def cells(self, points: np.ndarray) -> np.ndarray:
        """The cell of each point."""
        node, row = np.zeros(len(points), int), np.arange(len(points))
        for _ in range(self.depth):
            node = 2 * node + 1 + (points[row, self.directions[node]] > self.places[node])
        return node - (2**self.depth - 1)


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)


def _lists(rows: np.ndarray) -> pa.Array:
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(ends, rows.astype(np.float32).ravel())


def _projection(longest: float, asking: bool):
    """A column function that projects vectors, or queries, made as long as the longest vector."""
    def column(vectors: pa.Array) -> pa.Array:
        if not len(vectors):
            return pa.array([], pa.list_(pa.float32()))
        x = _matrix(vectors)
        squared = (x * x).sum(axis=1)
        if asking:
            x, level = x * (longest / np.sqrt(squared))[:, None], np.zeros(len(x))
        else:
            level = np.sqrt(np.maximum(0, longest**2 - squared))
        lines = np.random.default_rng(11).normal(size=(x.shape[1] + 1, WIDTH))
        return _lists(np.column_stack([x, level]) @ lines)

    return F.arrow_udf(column, "array<float>")


def _reach(kth: float, length: float, longest: float) -> float:
    """The squared projected distance that a vector with an inner product of at least ``kth`` hardly exceeds."""
    return LIMIT * np.maximum(0, 2 * longest**2 - 2 * longest * kth / length) + 1e-5 * longest**2


def search(rows: pa.Table, queries: pa.Table, longest: float, k: int) -> pa.Table:
    """The ``k`` other rows with the largest inner product with each query, as far as they reach its ``kth``.

    The nearest projections are verified first. They tell how far others can be, and all within
    that reach follow. Vectors are compared in single precision, and those near the ``k``-th exactly.
    """
    found = [(np.array([], np.int64), np.array([], np.int64), np.array([]))]
    if len(rows) and len(queries):
        x, p, ids = _matrix(rows["v"]), _matrix(rows["p"]).astype(np.float32), rows["id"].to_numpy()
        q, asked, query_ids = _matrix(queries["v"]), _matrix(queries["p"]).astype(np.float32), queries["id"].to_numpy()
        lengths, kths = np.sqrt((q * q).sum(axis=1)), queries["kth"].to_numpy()
        directions, units = (x / longest).astype(np.float32), (q / lengths[:, None]).astype(np.float32)
        across, slack, first = (p * p).sum(axis=1), 1e-5 * longest, 8 * k
        for i, query in enumerate(q):
            away = across - 2 * (p @ asked[i]) + asked[i] @ asked[i]
            kth = kths[i] / lengths[i]
            edge = np.partition(away, first)[first] if len(away) > first else np.inf
            score = directions[away <= edge] @ units[i] * longest
            if len(score) > k:
                # One more than k, as the query may be among them.
                kth = max(kth, np.partition(score, -k - 1)[-k - 1])
            # Equal vectors lie equally far: all of them are compared, as the smallest ids count.
            likely = np.flatnonzero(away <= max(_reach(kth, 1.0, longest), edge + slack * longest))
            score = directions[likely] @ units[i] * longest
            likely, score = likely[score >= kth - slack], score[score >= kth - slack]
            if len(score) > k + 1:
                likely = likely[score >= np.partition(score, -k - 1)[-k - 1] - slack]
            near = likely[ids[likely] != query_ids[i]]
            # Summed alike wherever a row stands, so that equal vectors tie.
            exact = (x[near] * query).sum(axis=1)
            best = np.lexsort((ids[near], -exact))[:k]
            found.append((np.full(len(best), query_ids[i]), ids[near][best], exact[best]))
    return pa.table([np.concatenate(c) for c in zip(*found)], ["query_id", "vec_id", "score"])


def usable(vector: Column) -> Column:
    """Vectors that have a direction: not NULL, no NULL or non-finite component, not all zero."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    return vector.isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda c: c != 0)


def _visited(points: DataFrame, visits: DataFrame, longest: float, k: int) -> DataFrame:
    """What queries find in the cells that they visit.

    Large cells are dealt to parts, and many queries of a cell to batches, so that no task holds
    more than a part and a batch. Rows move only for cells with visitors.
    """
    # One row for each cell, so at most 2**MAX_DEPTH.
    cells = points.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / CELL).alias("parts")).join(
        visits.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / QUERY_BLOCK).alias("batches")), "cell")
    cells = F.broadcast(saved(cells))
    own = lambda count, word: F.pmod(F.xxhash64("id", F.lit(word)), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    key = ["cell", "part", "batch"]
    rows = points.join(cells, "cell").select("id", "v", "p", "cell", own("parts", "row").alias("part"), every("batches").alias("batch"))
    asked = visits.join(cells, "cell").select(*(F.col(c).alias(c) for c in ("id", "v", "p", "kth", "cell")),
                                              every("parts").alias("part"), own("batches", "query").alias("batch"))
    return rows.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(lambda a, b: search(a, b, longest, k), FOUND)


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(vectors: DataFrame, queries: Column, k: int = 20, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """For each row where ``queries`` holds, the ``k`` other rows with the largest inner product.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the exact inner product
    in double precision. Ties go to the smaller id; with fewer other rows, all are returned.
    Rows without an id or a :func:`usable` vector take no part. Of rows that share an id, one
    counts, as neighbour and as query: the first in the order of components. Shorter vectors
    count as if zeros followed.
    """
    good = vectors.where(F.col(id_col).isNotNull() & usable(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"), queries.alias("asks"))
    squared = F.aggregate("v", F.lit(0.0), lambda total, c: total + c.cast("double") * c)
    n, rows, longest = good.agg(F.max(F.size("v")), F.count(F.lit(1)), F.sqrt(F.max(squared))).first()
    longest, zero = longest or 1.0, F.lit(0).cast(good.schema["v"].dataType.elementType)
    good = good.groupBy("id").agg(F.min("v").alias("v"), F.bool_or("asks").alias("asks"))
    good = good.withColumn("v", F.concat("v", F.array_repeat(zero, F.lit(n or 0) - F.size("v"))))
    points = saved(good.withColumn("p", _projection(longest, False)("v")))

    depth = min(MAX_DEPTH, max(0, math.ceil(math.log2(max(1, rows) / CELL))))
    sample = points.where(F.pmod(F.xxhash64("id"), F.lit(max(1, rows))) < (SAMPLE << depth)).select("p").toArrow()
    tree = Tree(_matrix(sample["p"]) if len(sample) else np.zeros((0, WIDTH)), depth)
    cell = F.arrow_udf(lambda p: pa.array(tree.cells(_matrix(p)) if len(p) else [], pa.int32()), "int")
    points = points.withColumn("cell", cell("p"))
    asked = points.where("asks").select("id", "v", _projection(longest, True)("v").alias("p"))
    asked = saved(asked.withColumn("cell", cell("p")))
    first = saved(_best(_visited(points, asked.withColumn("kth", F.lit(float("-inf"))), longest, k), k))

    # The corners of at most 2**MAX_DEPTH cells.
    corners = points.groupBy("cell").agg(*(f(F.col("p")[i]).alias(f"{f.__name__}{i}") for f in (F.min, F.max)
                                           for i in range(WIDTH))).toArrow()
    names = corners["cell"].to_numpy()
    low, high = (np.column_stack([corners[f"{f}{i}"].to_numpy() for i in range(WIDTH)]) for f in ("min", "max"))
    boxes = points.sparkSession.sparkContext.broadcast((names, low, high))

    def others(vectors: pa.Array, projected: pa.Array, own: pa.Array, kth: pa.Array) -> pa.Array:
        names, low, high = boxes.value
        found = []
        for q, p, home, score in zip(_matrix(vectors), _matrix(projected), own.to_pylist(), kth.to_pylist()):
            away = (np.maximum(0, np.maximum(low - p, p - high)) ** 2).sum(axis=1)
            found.append(names[(away <= _reach(score, np.sqrt(q @ q), longest)) & (names != home)].tolist())
        return pa.array(found, pa.list_(pa.int32()))

    known = first.groupBy("query_id").agg(F.min("score").alias("kth"), F.count(F.lit(1)).alias("n"))
    kth = F.when(F.col("n") >= k, F.col("kth")).otherwise(float("-inf"))
    going = asked.join(known, F.col("id") == F.col("query_id"), "left").select("id", "v", "p", "cell", kth.alias("kth"))
    going = going.select("id", "v", "p", "kth", F.explode(F.arrow_udf(others, "array<int>")("v", "p", "cell", "kth")).alias("cell"))
    found = first.drop("rank").union(_visited(points, saved(going), longest, k))
    return _best(found, k).select("query_id", "rank", "vec_id", "score")
