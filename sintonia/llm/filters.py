"""How document filters interact: what each removes, by itself and after the others.

Which filters a document fails is a bit mask. Documents are counted by mask, so what is left to
compute is as small for a large corpus as for a small one: five filters have 32 masks.

Every order of the filters passes through subsets of them. All subsets are walked in Gray-code
order, which toggles one filter at a time: each mask keeps a counter of the active filters that it
fails, and its documents leave the survivors when the counter leaves zero and rejoin them when it
returns. The survivors of every subset are stored, and each step of an order is the difference
between two of them.
"""

from __future__ import annotations

from dataclasses import replace
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sintonia.config import DEFAULT, effective
from sintonia.llm.frames import saved, share_of_a_task, text_or_empty
from sintonia.operators.joins import join_small, skew_join

#: A: under 100 words. B: under 80 different words in 100. C: over a tenth of the characters are
#: capitals A-Z. D: holds a mark of ``MARKS``. E: repeats the text of a document with a smaller id.
FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKS = b"#$%&*|"

COUNTS = ["documents", "good", "toxic"]
STEPS = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")


def failed_alone(text: bytes) -> int:
    """The filters that a UTF-8 text fails by itself, A being bit 0."""
    words = text.split()
    characters = np.count_nonzero(np.frombuffer(text, np.int8) >= -64)
    capitals = len(text) - len(text.translate(None, CAPITALS))
    tests = (len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * capitals > 10 * characters,
             len(text.translate(None, MARKS)) < len(text))
    return sum(failed << k for k, failed in enumerate(tests))


def failures(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             part_col: str = "lang") -> DataFrame:
    """One row per document: ``part``, ``failed`` (bit k for the k-th of ``FILTERS``), ``good`` and ``toxic``.

    NULL counts as an empty text and as an empty part. Rows that share the smallest id of a text
    are no repeats of each other; a NULL id is larger than any. A document is good or toxic if any
    of ``labels`` with its id has ``quality`` or ``toxic`` 1.
    """
    def alone(texts: pa.Array) -> pa.Array:
        return pa.array([failed_alone(t.as_py()) for t in texts.cast(pa.binary())], pa.int32())

    text = text_or_empty(text_col)
    rows = saved(docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"),
                             F.arrow_udf(alone, "int")(text).alias("alone"), F.unhex(F.sha2(text, 256)).alias("digest")))
    copies = rows.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # A text with more copies than half of a task's fair share is dealt to several tasks.
    fair = replace(effective(DEFAULT, docs.sparkSession), hot_key_rows=max(2, share_of_a_task(rows, rows.count()) // 2))
    marked = skew_join(rows, copies.drop("n"), ["digest"], "left", fair, salt_cols=["id"])
    again = F.col("first").isNotNull() & (F.col("id").isNull() | (F.col("id") > F.col("first")))
    marked = marked.select("id", "part", (F.col("alone") + F.when(again, REPEATED).otherwise(0)).alias("failed"))
    known = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return join_small(marked, known, ["id"], "left", bound=labels.select("doc_id")).select(
        "part", "failed", *(F.coalesce(c, F.lit(False)).alias(c) for c in COUNTS[1:]))


def survivors(cells: np.ndarray) -> np.ndarray:
    """For every set of active filters (a mask), the sums of the ``cells`` that fail none of them.

    ``cells`` has a row of counts for each mask of failed filters.
    """
    masks, failing = np.arange(len(cells)), np.zeros(len(cells), int)
    left, alive, active = np.empty_like(cells), cells.sum(axis=0), 0
    left[0] = alive
    for turn in range(1, len(cells)):
        toggled = turn & -turn
        active ^= toggled
        on = bool(active & toggled)
        touched = masks[masks & toggled > 0]
        failing[touched] += 1 if on else -1
        moved = cells[touched[failing[touched] == int(on)]].sum(axis=0)
        alive = alive - moved if on else alive + moved
        left[active] = alive
    return left


def steps(part: str, cells: np.ndarray, names: str = FILTERS) -> pd.DataFrame:
    """What each step of every order of the filters does to the documents of a part."""
    left, masks, every = survivors(cells), np.arange(len(cells)), len(cells) - 1
    rows, total = [], dict.fromkeys(names, 0)
    for order in permutations(names):
        active = 0
        for step, name in enumerate(order, 1):
            bit = 1 << names.index(name)
            lost = left[active] - left[active | bit]
            active |= bit
            total[name] += lost[0]
            fails = cells[masks & bit > 0, 0].sum()
            rows.append((part, "".join(order), step, left[active][0], lost[0], fails - lost[0],
                         left[every ^ bit][0] - left[every][0], lost[1], lost[2], name))
    out = pd.DataFrame(rows, columns=[c.split()[0] for c in STEPS.split(", ")])
    return out.assign(shapley=out["shapley"].map(total))


def audit(failed: DataFrame) -> DataFrame:
    """For each part, each order of ``FILTERS`` and each step, a row of counts over the part's documents.

    ``kept``: left after the step. ``removed``: removed by it. ``redundant``: fail its filter but
    were removed before. ``unique_fails``: fail its filter only. ``good_lost``, ``toxic_lost``:
    removed by it and good or toxic. ``shapley``: removed by its filter, summed over all orders.
    An empty table gives no rows.
    """
    cells = failed.groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))

    def walk(pdf: pd.DataFrame) -> pd.DataFrame:
        table = np.zeros((1 << len(FILTERS), len(COUNTS)), np.int64)
        table[pdf["failed"]] = pdf[COUNTS]
        return steps(pdf["part"].iloc[0], table)

    return cells.groupBy("part").applyInPandas(walk, STEPS)
