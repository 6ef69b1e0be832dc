"""Byte-level BPE encoding and decoding with tiktoken and a rank file.

The rank file (base64 token, space, rank per line) is read once where the job starts, at
most a few megabytes, and broadcast, so executors need no file of their own. Texts are
encoded where they are scanned: no shuffle.

A text longer than ``PIECE`` characters is encoded in pieces. Pieces end only between a
letter or digit and a space. The split pattern never matches across such a place, and
nothing before it looks ahead past it, so the ids are those of the whole text.

White space of such a length is more than the pattern can match. It is one token run by itself:
all of it at the end of a text, else all but the last character, which belongs to what follows.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How text is split before merging: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE = 50_000
#: What the split pattern takes for white space.
_SPACES = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_SAFE_END = re.compile(r"[^\W_](?= )")


def read_ranks(path: str) -> bytes:
    """The content of a rank file."""
    with open(path, "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def codec(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content, without special tokens; built once per Python worker."""
    pairs = (line.split() for line in ranks.splitlines() if line.strip())
    return tiktoken.Encoding("ranks", pat_str=pattern, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def _white_space(text: str, size: int) -> Iterator[tuple[int, int]]:
    """Start and end of what the split pattern would match of each white space of ``size`` or more."""
    for run in re.finditer(f"{_SPACES}{{{max(2, size)},}}", text):
        yield run.start(), run.end() - (run.end() < len(text))


def pieces(text: str, size: int = PIECE) -> Iterator[str]:
    """``text`` cut after at least ``size`` characters each, only where no token can cross."""
    start = 0
    while len(text) - start > size and (end := _SAFE_END.search(text, start + size - 1)):
        yield text[start:end.end()]
        start = end.end()
    yield text[start:]


@lru_cache(maxsize=2)
def unsplit(encoding: tiktoken.Encoding) -> tiktoken.Encoding:
    """The same tokenizer for a text that is one match of the split pattern."""
    return tiktoken.Encoding("unsplit", pat_str="(?s).+", special_tokens={},
                             mergeable_ranks={encoding.decode_single_token_bytes(i): i for i in range(encoding.n_vocab)})


def encode(encoding: tiktoken.Encoding, text: str | None, size: int = PIECE) -> list[int]:
    """Token ids of a whole text; none for NULL or an empty one."""
    if len(text or "") <= size:
        return encoding.encode_ordinary(text or "")
    ids, done = [], 0
    for start, end in _white_space(text, size):
        ids += [i for piece in pieces(text[done:start], size) for i in encoding.encode_ordinary(piece)]
        ids += unsplit(encoding).encode_ordinary(text[start:end])
        done = end
    return ids + [i for piece in pieces(text[done:], size) for i in encoding.encode_ordinary(piece)]


def encoder(spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN):
    """A column function from text to its token ids, ``array<int>``.

    NULL and empty texts give an empty array; equal texts give equal ids.
    """
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))

    def ids(texts: pa.Array) -> pa.Array:
        encoding = codec(ranks.value, pattern)
        # Lists of Python integers take nine times the memory of their values: one at a time.
        found = [np.array(encode(encoding, t.as_py()), np.int32) for t in texts]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int64).astype(np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *found]))

    return F.arrow_udf(ids, "array<int>")


def decoder(spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN):
    """A column function from token ids to the raw bytes they stand for.

    Bytes, not text: a cut run of ids may end inside a character. A NULL array gives NULL.
    """
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))

    def raw(ids: pa.Array) -> pa.Array:
        encoding = codec(ranks.value, pattern)
        values, ends, there = ids.values.to_numpy(), ids.offsets.to_numpy(), ids.is_valid().to_pylist()
        return pa.array([encoding.decode_bytes(values[a:b].tolist()) if known else None
                         for a, b, known in zip(ends, ends[1:], there)], pa.binary())

    return F.arrow_udf(raw, "binary")


def ids_digest(ids: Column) -> Column:
    """SHA-256 of the decimal ids joined by commas, lowercase hex."""
    return F.sha2(F.concat_ws(",", ids.cast("array<string>")), 256)
