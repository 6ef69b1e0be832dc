"""Mixing sources to target weights by balanced sampling (the cube method).

Each document of a source should appear ``target / size`` times. The whole part of that is
certain; the rest is a probability. Drawing each document by itself would let a source's
words miss their target, so documents are drawn together: their probabilities move through
the null space of two constraints, expected documents and expected words, until all but two
are 0 or 1. This runs in blocks of bounded size; what each block leaves open meets in later
blocks, until one block per source lands the last two.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sintonia.llm.frames import WORD, free_name, saved
from sintonia.operators.joins import join_small

MOST_COPIES = 3
BLOCK = 4_000
_SNAP = 1e-9


def word_count(text_col: str):
    """Words of a text (runs without ASCII white space); 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, source_col: str = "source", size_col: str = "size",
            most: float = MOST_COPIES) -> DataFrame:
    """Adds ``target`` and a number, ``part``, to a table of one row per source.

    Sources in code point order, NULL last, weigh 1, 2, 3 and again. They share the sum of all
    sizes by weight, but none gets more than ``most`` times its size; what that frees goes to
    the others by weight. So all that stay below their limit get the same per weight: the
    level at which the shares add up, found by going through the sources in the order in which
    they reach their limits. The table has a row per source, not per document, which is what
    the two global windows see.
    """
    by_name = Window.orderBy(F.col(source_col).asc_nulls_last())
    w, limit = F.col("t_weight"), most * F.col(size_col)
    t = sizes.withColumn("t_weight", (F.row_number().over(by_name) - 1) % 3 + 1).withColumn("t_full", limit / w)
    order = Window.orderBy("t_full", F.col(source_col).asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = F.sum(size_col).over(everything)
    t = t.withColumn("t_level", (total - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum(w).over(after))
    level = F.max(F.when(F.col("t_level") <= F.col("t_full"), F.col("t_level"))).over(everything)
    return (t.withColumn("t_level", level).withColumn("part", F.row_number().over(by_name).cast("long"))
            .withColumn("target", F.least(limit.cast("double"), F.coalesce(F.col("t_level") * w, limit).cast("double")))
            .drop("t_weight", "t_full", "t_level"))


def flight(p: np.ndarray, x: np.ndarray, u: np.ndarray) -> np.ndarray:
    """Moves the probabilities ``p`` until at most two lie strictly between 0 and 1.

    The sums of ``p`` and of ``p * x`` stay as they are. ``u`` has a number from 0 to 1 for
    each step, which chooses between its two directions so that each expectation holds.
    """
    p = p.copy()
    open_ = [i for i in range(len(p)) if _SNAP < p[i] < 1 - _SNAP]
    rest, held = iter(open_), []
    for step in range(len(open_)):
        while len(held) < 3 and (i := next(rest, None)) is not None:
            held.append(i)
        if len(held) < 3:
            break
        a, b, c = held
        # Orthogonal to (1, 1, 1) and to the three sizes; any move will do if the sizes are equal.
        way = (x[b] - x[c], x[c] - x[a], x[a] - x[b])
        if way == (0, 0, 0):
            way = (1.0, -1.0, 0.0)
        up = min((1 - p[i]) / d if d > 0 else -p[i] / d for i, d in zip(held, way) if d)
        down = min(p[i] / d if d > 0 else (p[i] - 1) / d for i, d in zip(held, way) if d)
        move = up if u[step] * (up + down) < down else -down
        for i, d in zip(held, way):
            p[i] += move * d
            if p[i] <= _SNAP or p[i] >= 1 - _SNAP:
                p[i] = round(p[i])
        held = [i for i in held if 0 < p[i] < 1]
    return p


def land(p: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Rounds the last open probabilities so that the words come nearest to what was expected."""
    left = np.flatnonzero((p > _SNAP) & (p < 1 - _SNAP))
    best, out = None, np.round(p)
    for bits in range(2 ** len(left)):
        pick = np.array([bits >> k & 1 for k in range(len(left))], float)
        miss = abs(float(((pick - p[left]) * x[left]).sum())), abs(float((pick - p[left]).sum())), bits
        if best is None or miss < best:
            best, out[left] = miss, pick
    return out


def _decide(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
    block = block.sort_by("order")
    p, size = block["p"].to_numpy(), block["size"].to_numpy().astype(float)
    # Chance comes from the rows' own hashes, so that a task that runs again decides alike.
    seed = int(np.bitwise_xor.reduce(block["order"].to_numpy().astype(np.uint64)))
    p = flight(p, size, np.random.default_rng(seed).random(len(p)))
    if key[2].as_py():
        p = land(p, size)
    return pa.table([block["part"], block["unit"], block["size"], pa.array(p)], ["part", "unit", "size", "p"])


def draw(units: DataFrame, block: int = BLOCK) -> DataFrame:
    """Decides units with a probability each: ``unit`` and ``p``, now 0 or 1.

    ``units`` has ``part`` (each is balanced by itself), ``unit``, ``size`` and ``p``. In every
    round each part is dealt to blocks of about ``block`` units. A block leaves two open at
    most, so the next round has under a thousandth of the units; a part in one block lands.
    """
    rest, done, turn = units.select("part", "unit", "size", "p"), None, 0
    while turn == 0 or not rest.isEmpty():
        counts = rest.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"))
        dealt = join_small(rest, counts, ["part"]).withColumn("order", F.xxhash64("unit", F.lit(turn)))
        dealt = dealt.select("part", "unit", "size", "p", "order", (F.col("blocks") == 1).alias("last"),
                             F.pmod(F.xxhash64("order"), F.col("blocks")).alias("block"))
        result = saved(dealt.groupBy("part", "block", "last").applyInArrow(
            _decide, "part long, unit long, size long, p double"))
        settled = F.col("p").isin(0.0, 1.0)
        ended = result.where(settled).select("unit", "p")
        done = ended if done is None else done.union(ended)
        rest, turn = result.where(~settled), turn + 1
    return done


def mix(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
        most: int = MOST_COPIES) -> DataFrame:
    """How often each document appears in the mix, one row per row of ``docs``.

    Columns: the id, ``row_key`` (a hash of id, source and text, to find the row again),
    ``size`` in words, ``source_size``, ``target`` (the source's words in the mix), ``copies``
    (0 to ``most``) and ``taken`` (``size * copies``). See :func:`targets` for the weights.

    Runs over the same rows agree. Documents without words may be in the mix but take nothing.
    NULL sources form one source, the last. NULL and repeated ids are drawn like any other
    row. An empty table gives no rows.
    """
    rows = saved(docs.select(F.col(id_col), F.col(source_col).alias("source"), row_key(id_col, source_col, text_col),
                             word_count(text_col).alias("size")))
    shares = saved(targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), size_col="source_size",
                           most=most))
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    # Rows alike in id, source and text share a key; their number tells them apart.
    again = Window.partitionBy("row_key").orderBy("size")
    rows = (rows.withColumnRenamed("source", "m_source").withColumn("m_again", F.row_number().over(again))
            .join(shares, F.col("m_source").eqNullSafe(F.col("source")))
            .withColumn("unit", F.xxhash64("row_key", "m_again"))
            .withColumn("m_whole", F.floor(times + _SNAP)).withColumn("p", F.greatest(times - F.col("m_whole"), F.lit(0.0))))
    drawn = draw(rows.select("part", "unit", "size", "p"))
    copies = (F.col("m_whole") + F.col("m_drawn")).cast("int")
    return (rows.drop("p").join(drawn.withColumnRenamed("p", "m_drawn"), "unit")
            .select(id_col, "row_key", "size", "source_size", "target", copies.alias("copies"),
                    (F.col("size") * copies).alias("taken")))


def row_key(id_col: str, source_col: str, text_col: str):
    return F.xxhash64(id_col, source_col, text_col).alias("row_key")


def mixed(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """The mix itself: each row of ``docs`` as often as :func:`mix` says, with its own columns.

    Rows alike in id, source and text all appear as often as the most frequent of them.
    """
    key, copies, turn = (free_name(docs, n) for n in ("m_key", "m_copies", "m_turn"))
    plan = mix(docs, id_col, source_col, text_col).groupBy("row_key").agg(F.max("copies").alias(copies))
    return (docs.withColumn(key, row_key(id_col, source_col, text_col))
            .join(plan.where(F.col(copies) > 0).withColumnRenamed("row_key", key), key)
            .withColumn(turn, F.explode(F.sequence(F.lit(1), F.col(copies))))
            .select(*docs.columns))
