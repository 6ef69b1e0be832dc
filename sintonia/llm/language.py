"""Language identification with averaged subword embeddings and a linear softmax.

A text is the average of the embeddings of its hashed character n-grams, followed by a linear
layer and a softmax. Both are trained here by stochastic gradient descent in numpy, on a
bounded sample of labelled documents: at most ``PER_LANGUAGE`` for each language and
``LARGEST_SAMPLE`` in all, chosen by a hash of their id. Since averaging and the layer are
linear, prediction needs only their product, one small row of scores for each n-gram.

Scores are calibrated on a fifth of the sample that training doesn't see: one temperature
makes them match how often they are right. The acceptance limit is set there too, low enough for
a few words and for texts in two of the learned languages: only what resembles none is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
PER_LANGUAGE = 400
LARGEST_SAMPLE = 4_000
#: Characters learned of one document at most.
PASSAGE = 4_000
BUCKETS = 1 << 14
WIDTH = 16
GRAMS = (1, 2, 3)
PIECE = 200
#: Length of the pieces that set the acceptance limit: a handful of words.
SHORT = 40
SLICES = 64
#: A text is never rejected with a higher score than this. One that is half in one language and
#: half in another scores somewhat below or above one half.
SURE = 0.4
#: Nor is it for having too many unknown n-grams, if at least this share is known.
FAMILIAR = 0.6


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def subwords(text: str) -> np.ndarray:
    """Buckets of all character n-grams of a text, lower-cased, any other signs than letters as one space."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    plain = points < 128
    points = np.where(plain & ((points < 97) | (points > 122)), np.uint32(32), points)
    points = points[np.concatenate(([True], (points[1:] != 32) | (points[:-1] != 32)))].astype(np.uint64)
    found = []
    for n in GRAMS:
        if len(points) >= n:
            h = np.full(len(points) - n + 1, n, np.uint64)
            for k in range(n):
                h = (h ^ points[k:len(points) - n + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
                h ^= h >> np.uint64(29)
            found.append((h >> np.uint64(17)) & np.uint64(BUCKETS - 1))
    return np.concatenate(found).astype(np.int64)


@dataclass(frozen=True)
class Model:
    """Scores per n-gram and language, the temperature they are calibrated with, the n-grams
    that training saw, and the lowest calibrated score and share of seen n-grams accepted."""

    languages: tuple[str, ...]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    accept_from: float = 0.0
    seen: np.ndarray | None = None
    seen_from: float = 0.0

    def familiar(self, found: np.ndarray) -> float:
        """The share of n-grams that training saw."""
        return 1.0 if self.seen is None else float(self.seen[found].mean())

    def logits(self, found: np.ndarray) -> np.ndarray:
        total = np.zeros(len(self.languages))
        for start in range(0, len(found), 1 << 16):
            total += self.scores[found[start:start + (1 << 16)]].sum(axis=0, dtype=np.float64)
        return total / len(found) + self.bias

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, calibrated score from 0 to 1, and whether the prediction is accepted."""
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0, False
        found = subwords(text)
        p = _softmax(self.logits(found)[None] / self.temperature)[0]
        best = int(p.argmax())
        accepted = p[best] >= self.accept_from and self.familiar(found) >= self.seen_from
        return self.languages[best], min(1.0, float(p[best])), bool(accepted)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _pieces(text: str, length: int = PIECE) -> list[str]:
    """A whole text in pieces, so that short texts are learned too."""
    return [p for i in range(0, len(text), length) if has_letter(p := text[i:i + length])]


def train(texts: list[str], labels: list[str], epochs: int = 4, batch: int = 64, rate: float = 0.5,
          seed: int = 7) -> Model:
    """Fits embeddings and layer on labelled texts. Texts without a letter are left out; no
    texts give a model that answers ``und``; the same input gives the same model."""
    pairs = [(t, y) for t, y in zip(texts, labels) if y is not None and has_letter(t)]
    languages = tuple(sorted({y for _, y in pairs}))
    if len(languages) < 2:
        return Model(languages, np.zeros((BUCKETS, len(languages)), np.float32), np.zeros(len(languages)))
    rng = np.random.default_rng(seed)
    pairs = [pairs[i] for i in rng.permutation(len(pairs))]
    apart = len(pairs) // 5
    examples = [(subwords(p), languages.index(y)) for t, y in pairs[apart:] for p in _pieces(t)]
    embedding = rng.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
    layer, bias = np.zeros((WIDTH, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    steps = max(1, epochs * -(-len(examples) // batch))
    for step in range(steps):
        at = step * batch % len(examples)
        if at < batch:
            order = rng.permutation(len(examples))
        chosen = [examples[i] for i in order[at:at + batch]]
        x = np.stack([np.bincount(found, minlength=BUCKETS) / len(found) for found, _ in chosen]).astype(np.float32)
        used = np.flatnonzero(x.any(axis=0))
        x = x[:, used]
        hidden = x @ embedding[used]
        slope = _softmax(hidden @ layer + bias)
        slope[np.arange(len(chosen)), [y for _, y in chosen]] -= 1
        slope *= rate * (1 - step / steps) / len(chosen)
        back = x.T @ (slope @ layer.T)
        layer -= 10 * hidden.T @ slope
        bias -= slope.sum(axis=0)
        embedding[used] -= 100 * back
    seen = np.zeros(BUCKETS, bool)
    for found, _ in examples:
        seen[found] = True
    model = Model(languages, embedding @ layer, bias.astype(float), seen=seen)
    return _calibrated(model, pairs[:apart] or pairs)


def _calibrated(model: Model, pairs: list[tuple[str, str]]) -> Model:
    found = [(model.logits(subwords(p)), model.languages.index(y)) for t, y in pairs for p in [t, *_pieces(t)[:8]]]
    logits, y = np.stack([x for x, _ in found]), np.array([y for _, y in found])
    at = np.arange(len(y))
    loss = {t: -np.log(np.maximum(_softmax(logits / t)[at, y], 1e-12)).mean() for t in np.geomspace(0.05, 20, 60)}
    temperature = float(min(loss, key=loss.get))
    short = [(subwords(p), y) for t, y in pairs for p in _pieces(t, SHORT)[:8]]
    parts, y = np.stack([model.logits(x) for x, _ in short]), np.array([y for _, y in short])
    # A text half in one language and half in another scores the mean of its halves.
    halves = (parts + np.roll(parts, 1, axis=0))[np.roll(y, 1) != y] / 2
    best = _softmax(np.concatenate([parts, halves]) / temperature).max(axis=1)
    limit = min(SURE, float(np.quantile(best, 0.001)))
    seen_from = min(FAMILIAR, float(np.quantile([model.familiar(x) for x, _ in short], 0.001)))
    return replace(model, temperature=temperature, accept_from=limit, seen_from=seen_from)


def held_out(id_col: str = "doc_id") -> Column:
    """The fourth of the documents that training never sees, by CRC-32 of the id as text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang") -> Model:
    """A model of the labelled documents that are not :func:`held_out`.

    Only ids and labels are ranked; the texts of the chosen few are fetched after that. Of a long
    text a passage of ``PASSAGE`` characters is learned, from a place that its id decides, and of
    rows that share an id and label one, so what reaches the driver is bounded.
    """
    ids = docs.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull() & F.col(id_col).isNotNull()
                     & ~held_out(id_col)).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    order = [F.xxhash64("id"), F.col("id")]
    # First within slices of a language, so that a frequent one doesn't meet whole in one task.
    for group in (["label", F.pmod(F.xxhash64("id"), F.lit(SLICES))], ["label"]):
        turn = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
        ids = ids.withColumn("turn", turn).where(F.col("turn") <= PER_LANGUAGE)
    chosen = ids.orderBy("turn", *order).limit(LARGEST_SAMPLE)
    start = F.pmod(F.xxhash64(id_col), F.greatest(F.length(text_col) - PASSAGE + 1, F.lit(1))).cast("int") + 1
    texts = docs.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.substring(F.col(text_col), start, F.lit(PASSAGE)).alias("text"))
    rows = texts.join(F.broadcast(chosen.select("id", "label").distinct()), "id").groupBy("id", "label").agg(
        F.min("text").alias("text")).toArrow()
    rows = rows.sort_by([("id", "ascending"), ("label", "ascending")]).slice(0, LARGEST_SAMPLE)
    return train(rows["text"].to_pylist(), rows["label"].to_pylist())


def predictor(docs: DataFrame, model: Model):
    """A column function from text to ``lang_pred``, ``score`` and ``accepted``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def column(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([x[k] for x in found], kind) for k, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))],
            ["lang_pred", "score", "accepted"])

    return F.arrow_udf(column, "lang_pred string, score double, accepted boolean")


def identify(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang") -> DataFrame:
    """The language of every whole text, learned from the labelled part of the same table.

    Returns the id, ``held_out``, ``lang_pred``, ``score`` and ``accepted`` for each row. Only
    the text decides a prediction. NULL texts and texts without a letter are ``und`` with
    score 0, and not accepted; so is everything if no document is labelled. Equal texts get
    equal predictions. An empty table stays empty.
    """
    guess = predictor(docs, fit(docs, id_col, text_col, label_col))
    found = docs.select(F.col(id_col), held_out(id_col).alias("held_out"), guess(F.col(text_col)).alias("found"))
    return found.select(id_col, "held_out", "found.*")


def keep_identified(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` whose language is accepted, unchanged.

    Without any labelled document nothing can be told, and only texts without a letter go.
    """
    model = fit(docs, id_col, text_col, label_col)
    if not model.languages:
        return docs.where(F.coalesce(F.col(text_col), F.lit("")).rlike(r"\p{L}"))
    return docs.where(predictor(docs, model)(F.col(text_col))["accepted"])
