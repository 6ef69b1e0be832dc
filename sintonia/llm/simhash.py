"""Near-duplicate documents by SimHash fingerprints and ball hashing.

A fingerprint has 64 bits; two documents are linked when theirs differ in at most ``RADIUS``
(3) bits. Instead of comparing pairs, each fingerprint emits the values around it and meets
its neighbours there: two that differ in up to three bits share a value that is one flipped
bit from the one and at most two from the other.

* Equal fingerprints are one: thousands of copies cost one row.
* Of two fingerprints three bits apart, one has an odd number of ones. Only odd ones emit
  values two flips away, and, as two of any three bits lie in the same half, only flips
  within a half.
* A fingerprint without a partner that agrees in one half up to one bit has no neighbour at
  all, as three bits cannot put two into both halves. That test is a few dozen narrow rows
  each, and only those that pass emit the full set.
* All that meet at a value and are within two flips of it are linked to the smallest that is
  within one flip. That is never more than three bits, it keeps them connected, and it gives
  a row per member, not per pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sintonia.llm.frames import dealt, free_name, saved
from sintonia.llm.graph import components

SHINGLE = 3
RADIUS = 3
SEED = 42


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The SimHash of a text's word shingles, repeats included; 0 without words.

    A-Z count as a-z; words are runs without ASCII white space; fewer words than ``shingle``
    make one shingle. A bit is set if it is set in over half of the shingles' XXH64 hashes.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    last = max(1, len(words) - shingle + 1)
    parts = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if last > 1 else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in parts), np.uint64, last)
    ones = np.zeros(64, np.int64)
    for start in range(0, last, 1 << 16):
        bits = np.unpackbits(hashes[start:start + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > last).tobytes(), "big")


_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprints(shingle: int = SHINGLE):
    """A column function from text to its fingerprint as a signed 64-bit number."""
    def column(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64))

    return F.arrow_udf(column, "long")


def _flips(bits: list[int]) -> Column:
    return F.array(*(F.lit(b - (1 << 64) if b >= 1 << 63 else b) for b in bits))


def _with_possible_partner(prints: DataFrame) -> DataFrame:
    """Fingerprints that agree with another one in a half, up to one bit of it."""
    halves = F.explode(F.array(F.struct(F.lit(0).alias("side"), F.col("f").bitwiseAND(0xFFFFFFFF).alias("half")),
                               F.struct(F.lit(1).alias("side"), F.shiftrightunsigned("f", 32).alias("half"))))
    halved = dealt(prints, "f").select("f", halves.alias("h")).select("f", "h.*")
    # One differing bit makes one of the two odd: only that one needs to try all flips.
    one_off = F.transform(_flips([1 << k for k in range(32)]), lambda b: F.col("half").bitwiseXOR(b))
    tried = F.when(F.bit_count("half") % 2 == 1, F.concat(F.array("half"), one_off)).otherwise(F.array("half"))
    places = halved.select("f", "side", F.explode(tried).alias("at"), "half")
    met = (places.groupBy("side", "at")
           .agg(F.min("f").alias("low"), F.max("f").alias("high"), F.max(F.col("at") == F.col("half")).alias("real"))
           .where("real and low != high").select("side", "at"))
    return places.join(met, ["side", "at"], "left_semi").select("f").distinct()


def links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between the distinct fingerprints in column ``f`` that connect all
    those which differ in at most three bits, and no others."""
    near = dealt(saved(_with_possible_partner(prints)), "f")
    one = [0] + [1 << k for k in range(64)]
    two = [1 << i | 1 << j for half in (0, 32) for i in range(half, half + 32) for j in range(i)  if j >= half]
    flip = lambda bits: F.transform(_flips(bits), lambda b: F.col("f").bitwiseXOR(b))
    close = near.select("f", F.explode(flip(one)).alias("at"), F.lit(True).alias("one"))
    odd = near.where(F.bit_count("f") % 2 == 1)
    wide = odd.select("f", F.explode(flip(two)).alias("at"), F.lit(False).alias("one"))
    # A value has at most 64 + 992 + 1 fingerprints around it, so no group is large.
    met = (close.union(wide).groupBy("at")
           .agg(F.min(F.when(F.col("one"), F.col("f"))).alias("a"), F.collect_list("f").alias("around"))
           .where(F.col("a").isNotNull() & (F.size("around") > 1)))
    pairs = met.select("a", F.explode("around").alias("b")).where("a != b").distinct()
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= RADIUS)


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """Each row's id, ``row_key`` (a hash of id and text), fingerprint ``f``, and the id and key of the
    ``first`` row of its group: the smallest id, NULL being larger than any."""
    key = F.xxhash64(id_col, text_col).alias("row_key")
    prints = saved(docs.select(F.col(id_col).alias("id"), key, fingerprints(shingle)(F.col(text_col)).alias("f")))
    row = F.struct(F.col("id").isNull().alias("none"), "id", "row_key")
    firsts = saved(prints.groupBy("f").agg(F.min(row).alias("first")))
    roots = components(links(firsts.select("f")))
    grouped = firsts.join(roots.withColumnRenamed("node", "f"), "f", "left").withColumn("root", F.coalesce("root", "f"))
    named = grouped.groupBy("root").agg(F.min("first").alias("least"))
    names = grouped.join(named, "root").select("f", F.col("least").alias("first"))
    return prints.join(names, "f")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = SHINGLE) -> DataFrame:
    """Each document's fingerprint and group: the id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable over links, its own included.

    Texts without words have fingerprint zero and are linked like any other. NULL ids get a
    group but never name one, unless it has no other id. Repeated ids give repeated rows. An
    empty table stays empty.
    """
    return _grouped(docs, id_col, text_col, shingle).select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("f")), 16, "0").alias("fingerprint"),
        F.col("first.id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle: int = SHINGLE) -> DataFrame:
    """``docs`` with one row of each group: one with the smallest id, or any if none has an id."""
    key, own = free_name(docs, "row_key"), docs.columns
    groups = saved(_grouped(docs, id_col, text_col, shingle).select(
        F.col("id").alias("x_id"), F.col("row_key").alias("x_key"),
        (F.col("id").eqNullSafe(F.col("first.id")) & (F.col("row_key") == F.col("first.row_key"))).alias("stays")))
    docs = docs.withColumn(key, F.xxhash64(id_col, text_col))
    same = F.col(id_col).eqNullSafe(F.col("x_id")) & (F.col(key) == F.col("x_key"))
    left = docs.join(groups.where("not stays").distinct(), same, "left_anti")
    # Rows alike in id and text stay together so far. They are few, if any.
    alike = saved(groups.where("stays").groupBy("x_id", "x_key").count().where("count > 1"))
    if not alike.isEmpty():
        left = left.join(alike, same, "left_anti").union(docs.join(alike, same, "left_semi").dropDuplicates([id_col, key]))
    return left.select(*own)
