"""The term index finds exactly what testing every term on every text finds."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sintonia.config import DEFAULT, Tuning
from sintonia.functions.matching import keyword_match
from sintonia.operators import matching as match_ops
from sintonia.operators import mentions as m

SHUFFLED = Tuning(broadcast_max_rows=0, hot_key_rows=2, salt_buckets=3)
TEXTS = "id long, title string, body string, aired_at timestamp_ntz, outlet_id long, slot_id long"
# Made-up titles and bodies: NULLs, letters of several bytes, wildcard characters, very short texts.
STORIES = [(1, "Banco Ñandú abre", "el BANCO ñandú abrió", None, 1, None), (2, None, "bancoñ", None, 1, None),
           (3, None, None, None, 1, None), (4, "", "", None, 1, None), (5, "a", None, None, 1, None),
           (6, "50% de agua_dulce", "x\ny [ab] 🙂🙂z", None, 1, None), (7, "zzzzzzzzzzzzzzzzzzz", "agua" * 5000, None, 1, None)]
TERMS = ["banco ñandú", "ÑANDÚ", "a", "", None, "%", "_", "agua%dulce", "a[gz]ua", "[ab", "[^a]", "50%", "🙂z", "x_y", "zzzzzzzz",
         "ñ", "%%", "agua_", "uaag", "é", "nco ñ", "ddddd"]


@pytest.mark.parametrize("tuning", [DEFAULT, SHUFFLED], ids=["copied", "shuffled"])
def test_patterns_equal_testing_all_pairs(spark, tuning):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abñ ") for _ in range(rng.randint(1, 12)))
    stories = spark.createDataFrame(STORIES + [(100 + k, word() * 3, word() * 9, None, 1, None) for k in range(60)], TEXTS)
    terms = spark.createDataFrame([(t,) for t in TERMS + [word() for _ in range(80)]], "term string")
    got = m.mentions(match_ops.story_texts(stories).select("news_id", "title_l", "body_l"), m.pattern_terms(terms), tuning)
    pairs = stories.crossJoin(terms.select(F.lower("term").alias("term")).distinct())
    want = pairs.where(keyword_match(F.col("title"), F.col("body"), F.col("term"))).select(
        "id", "term", keyword_match(F.col("title"), F.lit(None), F.col("term")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_literal_terms_have_no_wildcards(spark):
    stories = match_ops.story_texts(spark.createDataFrame(STORIES, TEXTS)).select("news_id", "title_l", "body_l")
    terms = spark.createDataFrame([("50%",), ("agua_",), ("[AB]",), ("%",), ("",), (None,), ("_",)], "term string")
    got = m.mentions(stories, m.literal_terms(terms)).collect()
    assert sorted(map(tuple, got)) == [(6, "%", True), (6, "50%", True), (6, "[ab]", False), (6, "_", True), (6, "agua_", True)]


def test_runs_are_the_bytes_from_each_place():
    text = "añ🙂 bcdefghij".encode()
    assert m.byte_runs(text).tolist() == [int.from_bytes(text[k:k + 8], "little") for k in range(len(text))]
    assert m.byte_runs(b"").tolist() == []


def test_runs_across_the_parts_of_a_long_text(spark, monkeypatch):
    monkeypatch.setattr(m, "_PART", 16)
    runs = spark.createDataFrame([(int(r),) for r in m.byte_runs(b"abcdefgh")[:1].view(np.int64)], "run long")
    texts = spark.createDataFrame([("x" * k + "abcdefgh" + "y" * 40,) for k in range(40)], "text string")
    assert texts.where(F.size(m._run_filter(runs)("text")) > 1).count() == 40


def test_no_terms_or_no_texts(spark):
    stories = match_ops.story_texts(spark.createDataFrame(STORIES, TEXTS)).select("news_id", "title_l", "body_l")
    terms = spark.createDataFrame([("agua",)], "term string")
    for tuning in (DEFAULT, SHUFFLED):
        assert m.mentions(stories, m.pattern_terms(terms.limit(0)), tuning).count() == 0
        assert m.mentions(stories.limit(0), m.pattern_terms(terms), tuning).count() == 0


def test_stories_are_assigned_to_the_clients_they_name(spark):
    clients = spark.createDataFrame([(1, " Banco ÑANDÚ ", False), (2, "banco ñandú", False), (3, "agua", True), (4, "agua", None),
                                     (5, "  ", False), (6, None, False), (7, "50%", False)],
                                    "id long, name string, is_deleted boolean")
    assigned = spark.createDataFrame([(1, 1), (1, 1), (None, 6), (9, 2)], "client_id long, news_id long")
    stories = spark.createDataFrame(STORIES, TEXTS)
    for tuning in (DEFAULT, SHUFFLED):
        named = match_ops.named_stories(assigned, stories, clients, tuning)
        assert sorted(map(tuple, named.collect())) == [(2, 1, True), (7, 6, True)]
        plan = named._jdf.queryExecution().executedPlan().toString()
        assert "NestedLoop" not in plan and "Cartesian" not in plan
        again = assigned.unionByName(named.select("client_id", "news_id"))
        assert match_ops.named_stories(again, stories, clients, tuning).count() == 0
