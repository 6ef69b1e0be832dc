"""The LIKE-pattern keyword test against a brute-force matcher and hand-worked cases."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sintonia.functions.matching import keyword_match, like_regex


def like_contains(text, term):
    """Brute-force matcher: does ``text`` contain a substring matching LIKE ``term``?"""
    if text is None or term is None:
        return False
    text, term = text.lower(), term.lower()
    tokens, i = [], 0
    while i < len(term):
        ch = term[i]
        if ch == "[":
            j = term.find("]", i + 1)
            if j == -1 or j == i + 1 or term[i + 1:j] == "^":
                return False
            body = term[i + 1:j]
            neg = body.startswith("^")
            chars = body[1:] if neg else body
            k = 0
            while k + 2 < len(chars):
                if chars[k + 1] == "-":
                    if chars[k] > chars[k + 2]:
                        return False
                    k += 3
                else:
                    k += 1
            tokens.append(("class", neg, chars))
            i = j + 1
        elif ch == "%":
            tokens.append(("any",))
            i += 1
        elif ch == "_":
            tokens.append(("one",))
            i += 1
        else:
            tokens.append(("lit", ch))
            i += 1

    def in_class(c, chars):
        k = 0
        while k < len(chars):
            if k + 2 < len(chars) and chars[k + 1] == "-":
                if chars[k] <= c <= chars[k + 2]:
                    return True
                k += 3
            else:
                if c == chars[k]:
                    return True
                k += 1
        return False

    def match_at(ti, pos):
        if ti == len(tokens):
            return True
        tok = tokens[ti]
        if tok[0] == "any":
            return any(match_at(ti + 1, p) for p in range(pos, len(text) + 1))
        if pos >= len(text):
            return False
        c = text[pos]
        if tok[0] == "one":
            ok = True
        elif tok[0] == "lit":
            ok = c == tok[1]
        else:
            ok = in_class(c, tok[2]) != tok[1]
        return ok and match_at(ti + 1, pos + 1)

    return any(match_at(0, p) for p in range(len(text) + 1))


CASES = [
    ("sol", "CONSOLA", True),
    ("educacion", "educación", False),
    ("s_l", "sol", True),
    ("s%l", "sol", True),
    ("s[ao]l", "sol", True),
    ("s[^ao]l", "sol", False),
    ("", "cualquier cosa", True),
    (None, "sol", False),
    ("sol", None, False),
    ("[ab", "xx[ab", False),
    ("a\\b", "A\\B", True),
    ("s%l", "s\nl", True),
    ("a.b", "axb", False),
    ("(x", "(x)", True),
    ("sol ", "sol", False),
    ("ñandú", "ÑANDÚ", True),
    ("[a-c]z", "bz", True),
    ("😀_", "x😀y", True),
    ("[z-a]x", "ax", False),
]


@pytest.fixture(scope="module")
def like_df(spark):
    return spark.createDataFrame(CASES, "term string, body string, expected boolean")


def test_hand_worked_cases(like_df):
    got = like_df.select("expected", keyword_match(F.lit(None).cast("string"), F.col("body"), F.col("term"))
                         .alias("m")).collect()
    assert [r["m"] for r in got] == [r["expected"] for r in got]


def test_title_or_body(spark):
    df = spark.createDataFrame([(None, "el sol"), ("Sol", None), (None, None)], "title string, body string")
    got = [r[0] for r in df.select(keyword_match(F.col("title"), F.col("body"), F.lit("sol"))).collect()]
    assert got == [True, True, False]


def test_brute_force_agrees_on_cases():
    for term, body, expected in CASES:
        assert like_contains(body, term) == expected, (term, body)


alphabet = st.sampled_from(list("abñ%_[]^-\\.* \n"))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.text(alphabet, max_size=6), st.text(st.sampled_from(list("abñAÑ[]%_.\\ \n")),
                                                                  max_size=12)), min_size=1, max_size=25))
def test_like_regex_matches_brute_force(spark, pairs):
    df = spark.createDataFrame(pairs, "term string, body string")
    got = df.select("term", "body", keyword_match(F.lit(None).cast("string"), F.col("body"), F.col("term"))
                    .alias("m")).collect()
    for r in got:
        assert r["m"] == like_contains(r["body"], r["term"]), (r["term"], r["body"])


def test_regex_is_valid_java(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in CASES if t is not None], "term string")
    for r in df.select(like_regex(F.lower("term")).alias("re")).collect():
        if r["re"] is not None:
            re.compile(r["re"].replace("(?s)", "", 1), re.S)
