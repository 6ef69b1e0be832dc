import hashlib
import os

from pyspark.sql import functions as F
from rows import odd_rows, prose, table

from sintonia.llm import jobs, tokens


def test_ids_are_the_library_s_own_and_decode_to_the_text(spark):
    path = jobs.rank_path()
    plain = tokens.codec(tokens.read_ranks(path))
    docs = table(spark, [r for r in odd_rows() if r[0] is not None][:17])
    ids = docs.select("doc_id", "text", tokens.encoder(spark, path)("text").alias("ids"))
    for i, text, found, raw in ids.select("*", tokens.decoder(spark, path)("ids")).collect():
        assert found == plain.encode_ordinary(text or ""), i
        assert bytes(raw).decode() == (text or "")


def test_pieces_of_long_texts_give_the_same_ids():
    plain = tokens.codec(tokens.read_ranks(jobs.rank_path()))
    text = "It's  here,\n\n  isn't 4 it?\t" + prose(3, 500) + " 'll    x  y 12 " * 50 + "z" * 300
    for size in (1, 7, 64, 1000):
        assert "".join(tokens.pieces(text, size)) == text
        assert tokens.encode(plain, text, size) == plain.encode_ordinary(text)


def test_white_space_too_long_for_the_split_pattern():
    plain = tokens.codec(tokens.read_ranks(jobs.rank_path()))
    for spaces in (" " * 90, "\n" * 90, " \t\u3000\n" * 30, " " * 90 + "\n"):
        for text in (spaces, "a" + spaces, spaces + "b", f"a{spaces}b", f"7{spaces}. x{spaces}é {spaces}"):
            assert tokens.encode(plain, text, 50) == plain.encode_ordinary(text)
    text = "word" + " " * 5_000_000 + "end"
    assert plain.decode(tokens.encode(plain, text)) == text


def test_digests(spark):
    (row,) = jobs.digests(table(spark, [(5, "a b", *[None] * 6)]), jobs.rank_path()).collect()
    ids = tokens.codec(tokens.read_ranks(jobs.rank_path())).encode_ordinary("a b")
    want = [hashlib.sha256(x).hexdigest() for x in (",".join(map(str, ids)).encode(), b"a b")]
    assert tuple(row) == (5, len(ids), *want)
    assert jobs.digests(table(spark, []), jobs.rank_path()).count() == 0
    assert os.path.exists(jobs.rank_path())
    assert jobs.digests(table(spark), jobs.rank_path()).where(F.col("doc_id").isNull()).count() == 2
