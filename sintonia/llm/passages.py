"""Repeated passages inside documents.

Paragraphs (lines) of at least ``SHORTEST`` words are compared by their five-word shingles.
MinHash signatures are cut into bands; paragraphs that agree in a band are compared in full,
those with a Jaccard similarity of ``SIMILAR`` or more are linked, and linked ones form a group
of which the earliest stays. With 8 bands of 2 hashes, 99.97 % of the pairs at the limit meet.

A passage can also repeat in the middle of longer, otherwise different paragraphs. So texts are
cut into stretches too, at words whose hash is the smallest of those around them. Copies are
cut alike whatever surrounds them, and equal stretches form a group without any signature.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sintonia.llm.frames import saved
from sintonia.llm.graph import components
from sintonia.operators.joins import fits_broadcast
from sintonia.session import new_output_dir

SHINGLE = 5
SIMILAR = 0.8
SHORTEST = 20
BANDS, ROWS = 8, 2
AROUND = 6
STRETCH = 8
#: Words of a band's paragraphs that one block holds; a task compares two blocks.
BLOCK = 500_000
_FACTORS = np.random.default_rng(3).integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _shingles(hashes: np.ndarray) -> np.ndarray:
    """A hash for each run of five words."""
    out = np.zeros(len(hashes) - SHINGLE + 1, np.uint64)
    for k in range(SHINGLE):
        out = (out ^ hashes[k:len(out) + k]) * _MIX
        out ^= out >> np.uint64(31)
    return out


def _bands(shingles: np.ndarray) -> list[int]:
    least = np.full(len(_FACTORS), 2**64 - 1, np.uint64)
    for start in range(0, len(shingles), 4096):
        least = np.minimum(least, (_FACTORS[:, None] * shingles[start:start + 4096]).min(axis=1))
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in least.reshape(BANDS, ROWS).T:
        keys = (keys ^ row) * _MIX
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64).tolist()


def _cuts(hashes: np.ndarray) -> np.ndarray:
    """Words with the smallest hash among ``AROUND`` words to either side, the first of equals."""
    padded = np.concatenate([np.full(AROUND, 2**64 - 1, np.uint64), hashes, np.full(AROUND, 2**64 - 1, np.uint64)])
    n, before, after = len(hashes), None, None
    for k in range(1, AROUND + 1):
        left, right = padded[AROUND - k:AROUND - k + n], padded[AROUND + k:AROUND + k + n]
        before = left if before is None else np.minimum(before, left)
        after = right if after is None else np.minimum(after, right)
    return np.flatnonzero((hashes < before) & (hashes <= after))


def units(text: str | None, shingles: bool = False) -> list[tuple]:
    """The parts of a text that are compared: first word, number of words, 128-bit hash of the
    words, and band keys. Stretches have no keys. ``shingles`` adds paragraphs' shingles, and
    leaves out stretches."""
    lines = [line.split() for line in (text or "").encode().split(b"\n")]
    count = sum(map(len, lines))
    if count < STRETCH:
        return []
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for line in lines for w in line), np.uint64, count)
    runs, found, at = _shingles(hashes), [], 0
    for words in lines:
        if len(words) >= SHORTEST:
            own = runs[at:at + len(words) - SHINGLE + 1]
            found.append((at, len(words), xxhash.xxh128_digest(b" ".join(words)),
                          np.unique(own).view(np.int64).tolist() if shingles else _bands(own)))
        at += len(words)
    if not shingles:
        cuts, raw = _cuts(hashes).tolist(), hashes.tobytes()
        found += [(a, b - a, xxhash.xxh128_digest(raw[8 * a:8 * b]), []) for a, b in zip(cuts, cuts[1:]) if b - a >= STRETCH]
    return found


_UNITS = "array<struct<start:int,words:int,unit:binary,keys:array<long>>>"


def _lists(lists: list[list], kind: pa.DataType) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, lists)], dtype=np.int64).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array([x for one in lists for x in one], kind))


def _column(shingles: bool):
    """A column function from text to its :func:`units`."""
    def column(texts: pa.Array) -> pa.Array:
        found = [units(t.as_py(), shingles) for t in texts]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int64).astype(np.int32)
        start, words, unit, keys = zip(*(u for one in found for u in one)) if ends[-1] else ((), (), (), ())
        return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(
            [pa.array(start, pa.int32()), pa.array(words, pa.int32()), pa.array(unit, pa.binary()), _lists(keys, pa.int64())],
            ["start", "words", "unit", "keys"]))

    return F.arrow_udf(column, _UNITS)


def _similar(group: pa.Table) -> pa.Table:
    """Links that connect all paragraphs of a band that are similar enough, and no others.

    A paragraph is compared with one member after the other of each cluster found so far until
    one is similar, which is the first one for true copies.
    """
    clusters, links = [], []
    lists = group["keys"].combine_chunks()
    values, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
    sets = [set(values[a:b].tolist()) for a, b in zip(ends, ends[1:])]
    for unit, own in sorted(zip(group["unit"].to_pylist(), sets), key=lambda x: x[0]):
        joined, rest = [(unit, own)], []
        for cluster in clusters:
            near = next((u for u, s in cluster if len(own & s) >= SIMILAR * len(own | s)), None)
            if near is None:
                rest.append(cluster)
            else:
                links.append((near, unit))
                joined = cluster + joined
        clusters = [*rest, joined]
    return pa.table([pa.array([x[k] for x in links], pa.binary()) for k in (0, 1)], ["a", "b"])


def _blocks(met: DataFrame) -> DataFrame:
    """``met`` with ``pair``, the two blocks that are compared together, once for each such pair.

    Paragraphs of a band are dealt to its ``blocks``. Any two of them meet in some pair, so all
    links are found while no task holds more than two blocks.
    """
    own = F.pmod(F.xxhash64("unit", F.lit(1)), F.col("blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda b: (b != own) | (F.col("blocks") == 1))
    return met.select("band", "unit", F.explode(F.transform(others, lambda b: F.struct(
        F.least(b, own).alias("low"), F.greatest(b, own).alias("high")))).alias("pair"))


def _only(df: DataFrame, wanted: DataFrame, key: str, nulls: bool = False) -> DataFrame:
    """The rows of ``df`` whose key is in ``wanted``, moved only if that is too large to copy to every task.

    With ``nulls``, a NULL key matches another."""
    wanted = wanted.select(F.col(key).alias("wanted"))
    same = F.col(key).eqNullSafe(F.col("wanted")) if nulls else F.col(key) == F.col("wanted")
    return df.join(F.broadcast(wanted) if fits_broadcast(wanted) else wanted, same, "left_semi")


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      block: int = BLOCK) -> DataFrame:
    """Every passage that repeats an earlier one: the id, ``start`` (its first word, from 0),
    ``words``, and ``keep_id`` and ``keep_start`` of the earliest one.

    Earlier means a smaller id, or further up in the same document; a NULL id comes first.
    Words are runs without ASCII white space. A repeated paragraph and stretches in it are
    reported each, so rows can overlap. Texts with fewer words than a stretch have no passages.
    Rows that share an id and a text count as one. ``block`` bounds what a task compares, in words.
    """
    spark = docs.sparkSession
    path = new_output_dir(spark, "passages")
    docs.select(F.col(id_col).alias("doc"), F.inline(_column(False)(F.col(text_col)))).write.parquet(path)
    parts = spark.read.parquet(path)

    bands = parts.where(F.size("keys") > 0).select("doc", "unit", "words", F.explode("keys").alias("band"))
    short = F.xxhash64("unit")
    shared = (bands.groupBy("band").agg(F.min(short).alias("low"), F.max(short).alias("high"))
              .where("low != high").select("band"))
    met = saved(_only(bands, saved(shared), "band").groupBy("band", "unit").agg(
        F.min("doc").alias("doc"), F.max("words").alias("words")))
    # True copies agree in most bands: of bands with the same paragraphs, one is enough.
    alike = met.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("unit")).alias("x"),
                                    F.bit_xor(F.xxhash64("unit", F.lit(1))).alias("y"),
                                    F.ceil(F.sum("words") / block).alias("blocks"))
    met = saved(met.drop("words").join(alike.groupBy("n", "x", "y", "blocks").agg(F.min("band").alias("band")), "band"))
    wanted = saved(met.groupBy("unit").agg(F.min("doc").alias("id")))
    texts = _only(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), wanted.select("id").distinct(), "id", nulls=True)
    shingles = _only(texts.select(F.inline(_column(True)(F.col("text")))).select("unit", "keys"), wanted.select("unit"), "unit")
    links = (_blocks(met).join(shingles.dropDuplicates(["unit"]), "unit")
             .groupBy("band", "pair").applyInArrow(_similar, "a binary, b binary"))
    roots = components(links)

    # Most parts are the only ones of their kind: they are told by a short hash and left out.
    again = parts.groupBy(short.alias("short")).count().where("count > 1").select("short")
    again = saved(again.union(roots.select(F.xxhash64("node"))).distinct())
    place = F.struct("doc", "start").alias("place")
    parts = saved(_only(parts.select("unit", "words", place, short.alias("short")), again, "short").drop("short"))
    firsts = parts.groupBy("unit").agg(F.min("place").alias("place"), F.count(F.lit(1)).alias("n"))
    groups = saved(firsts.join(roots.withColumnRenamed("node", "unit"), "unit", "left").where("root is not null or n > 1"))
    alone = groups.where("root is null").select("unit", F.col("place").alias("keep"))
    grouped = groups.where("root is not null")
    keep = grouped.groupBy("root").agg(F.min("place").alias("keep"))
    keep = alone.union(grouped.join(keep, "root").select("unit", "keep"))
    return (parts.join(keep, "unit").where("place != keep")
            .select(F.col("place.doc").alias(id_col), F.col("place.start").alias("start"), "words",
                    F.col("keep.doc").alias("keep_id"), F.col("keep.start").alias("keep_start")).distinct())
