"""Finding which of many terms each text mentions, without testing every term on every text.

Each term is filed under one short run of its bytes, the one that is rarest in the texts. A text
emits only those of its runs that are on file, they lead to the terms filed there, and only these
terms are tested. So the work grows with likely matches, not with texts times terms.

* Runs have 8, 4, 2 or 1 bytes: the longest that the term is not too short for. A run is read as a
  64-bit number, so all runs of a text are found with a few array operations.
* A term with wildcards is filed under a run of its longest literal piece. Without any, as for an
  empty term, it is filed under the empty run, which every text emits.
* What is on file reaches the texts as a bitmap of at most ``MAX_FILTER_BITS`` bits, however many
  terms there are. The terms themselves are copied to every task only if they pass a size check;
  otherwise they meet the runs in a salted join of numbers, and texts cross the network once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sintonia.config import DEFAULT, Tuning
from sintonia.functions.matching import prepared_terms, text_matches
from sintonia.operators.joins import fits_broadcast, skew_join
from sintonia.session import checkpoint_root

RUN_LENGTHS = (8, 4, 2, 1)
EMPTY_RUN = 0
#: Texts in which runs are counted to tell rare ones. A poor choice costs time, never a match.
SAMPLE_TEXTS = 1000
#: The bitmap has 64 to 128 bits for each run on file, up to 2**28 bits (32 MB).
MAX_FILTER_BITS = 28
_PART = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)  # spreads similar runs over the bitmap


def literal_terms(terms: DataFrame) -> DataFrame:
    """Terms to look for as they stand: the distinct lower-cased ``term`` values that are not empty."""
    lowered = terms.select(F.lower("term").alias("term_l")).where("term_l != ''").distinct()
    return lowered.select("term_l", F.lit(None).cast("string").alias("term_re"), F.lit(True).alias("term_plain"))


def pattern_terms(terms: DataFrame) -> DataFrame:
    """Terms to look for as LIKE patterns: the distinct lower-cased ``term`` values that can match."""
    lowered = terms.select(F.lower("term").alias("term")).where("term is not null").distinct()
    return prepared_terms(lowered).where("term_plain or term_re is not null").select("term_l", "term_re", "term_plain")


def byte_runs(text: bytes) -> np.ndarray:
    """The 8 bytes from each place of ``text`` as a number, first byte lowest; zeros follow the end."""
    padded = np.frombuffer(text + bytes(15), np.uint8)
    runs = np.empty(-(-len(text) // 8) * 8, np.uint64)
    for k in range(8):
        runs[k::8] = padded[k:k + len(runs)].view("<u8")
    return runs[:len(text)]


def _of_length(runs: np.ndarray, length: int) -> np.ndarray:
    return runs[:max(0, len(runs) - length + 1)] & np.uint64((1 << 8 * length) - 1)


def _places(runs: np.ndarray, bits: int) -> np.ndarray:
    return (runs * _MIX) >> np.uint64(64 - bits)


def _term_runs(pieces: pa.Array) -> pa.Array:
    """All runs of each literal piece, of the greatest length that fits."""
    found = []
    for piece in pieces.cast(pa.binary()):
        text = piece.as_py() or b""
        length = next((n for n in RUN_LENGTHS if n <= len(text)), 0)
        runs = np.unique(_of_length(byte_runs(text), length)) if length else np.array([EMPTY_RUN], np.uint64)
        found.append(runs.view(np.int64).tolist())
    return pa.array(found, pa.list_(pa.int64()))


def _run_filter(runs: DataFrame):
    """A column function from text to its runs that are in ``runs`` (and, rarely, others)."""
    count = runs.count()
    bits = min(MAX_FILTER_BITS, max(12, math.ceil(math.log2(64 * max(1, count)))))

    def places(values: pa.Array) -> pa.Array:
        return pa.array(_places(values.to_numpy().view(np.uint64), bits).view(np.int64))

    place = runs.select(F.arrow_udf(places, "long")("run").alias("place"))
    words = place.select(F.shiftright("place", 6).alias("word"), F.expr("shiftleft(1L, cast(place % 64 as int))").alias("bit"))
    # At most 2**22 pairs of numbers, as the bitmap has no more words.
    used = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bitmap = np.zeros(1 << bits - 6, np.uint64)
    bitmap[used["word"].to_numpy()] = used["bits"].to_numpy().view(np.uint64)
    shared = runs.sparkSession.sparkContext.broadcast(bitmap)

    def on_file(texts: pa.Array) -> pa.Array:
        found, filed = [], shared.value
        for text in texts.cast(pa.binary()):
            text, hits = text.as_py(), [np.array([EMPTY_RUN], np.uint64)]
            for start in range(0, len(text), _PART):
                runs = byte_runs(text[start:start + _PART + 7])
                for length in RUN_LENGTHS:
                    some = _of_length(runs, length)
                    at = _places(some, bits)
                    hits.append(some[(filed[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) > 0])
            found.append(np.unique(np.concatenate(hits)).view(np.int64).tolist())
        return pa.array(found, pa.list_(pa.int64()))

    return F.arrow_udf(on_file, "array<long>")


def file_terms(terms: DataFrame, texts: DataFrame) -> DataFrame:
    """``terms`` with the ``run`` that each is filed under; ``texts`` (in column ``text``) tell rare runs."""
    pieces = F.when(F.col("term_plain"), F.array("term_l")).otherwise(F.split("term_l", r"\[[^\]]*\]|[%_]"))
    longest = F.array_max(F.transform(pieces, lambda p: F.struct(F.octet_length(p).alias("n"), p.alias("text"))))["text"]
    checkpoint_root(terms.sparkSession)
    options = terms.select("*", F.explode(F.arrow_udf(_term_runs, "array<long>")(longest)).alias("run")).checkpoint()
    seen = texts.limit(SAMPLE_TEXTS).select(F.explode(_run_filter(options.select("run").distinct())("text")).alias("run"))
    rarity = F.struct(F.coalesce("count", F.lit(0)), F.col("run"))
    filed = options.join(seen.groupBy("run").count(), "run", "left").groupBy(*terms.columns).agg(
        F.min_by("run", rarity).alias("run"))
    # The sample can differ when a task is run again: what is on file must not.
    return filed.checkpoint()


def mentions(texts: DataFrame, terms: DataFrame, tuning: Tuning = DEFAULT) -> DataFrame:
    """One row per text and term that its title or body contains.

    ``texts`` has ``news_id``, lower-cased ``title_l`` and ``body_l``, and columns to keep.
    ``terms`` comes from :func:`literal_terms` or :func:`pattern_terms`. Returns the kept columns
    with ``term_l`` and ``in_title``. NULL texts mention nothing.
    """
    kept = [c for c in texts.columns if c not in ("title_l", "body_l")]
    # The separator can make runs that are in neither text, never hide one.
    whole = F.concat_ws("\n", "title_l", "body_l")
    filed = file_terms(terms, texts.select(whole.alias("text")))
    emitted = F.explode(_run_filter(filed.select("run").distinct())(whole)).alias("run")
    in_title, in_body = (F.coalesce(text_matches(F.col(c), F.col("term_l"), F.col("term_re"), F.col("term_plain")),
                                    F.lit(False)) for c in ("title_l", "body_l"))
    if fits_broadcast(filed, tuning):
        likely = texts.select("*", emitted).join(F.broadcast(filed), "run")
    else:
        runs = texts.select("news_id", emitted).checkpoint()
        likely = skew_join(runs, filed, ["run"], "inner", tuning).join(texts, "news_id")
    return likely.where(in_title | in_body).select(*kept, "term_l", in_title.alias("in_title"))
