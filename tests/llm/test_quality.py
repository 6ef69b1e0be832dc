import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from rows import odd_rows, prose, table

from sintonia.llm import quality

GOOD = [prose(k, 80) for k in range(40)]
BAD = ["spam and more " * 30 for _ in range(40)]


def expected(text):
    """The measures by plain string work on characters."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    often = {r for r, n in Counter(runs).items() if n > 1}
    repeats = {k + j for k, r in enumerate(runs) if r in often for j in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines),
            len(lines) - len(set(lines)), len(repeats))


def test_measures_of_odd_rows(spark):
    # Made-up texts: white space that is not ASCII, repeated lines, symbols, overlapping repeats.
    texts = ["a b c d", "x\n x\nx\n\n \nx", "#1 <b> 100% & more | *", "a b a b a b a b", "é " * 12, "\x0b\x0c\r"]
    rows = odd_rows() + [(100 + k, t, None, None, *[None] * 4) for k, t in enumerate(texts)]
    text = {r[0]: r[1] for r in rows if r[0] is not None}
    got = quality.judge(table(spark, rows)).collect()
    assert len(got) == len(rows)
    for r in got:
        if r["doc_id"] is not None:
            want = expected(text[r["doc_id"]])
            assert tuple(r[m] for m in quality.MEASURES) == want, r["doc_id"]
            assert r["base_failed"] == (want[0] < 10 or 100 * want[5] > 20 * want[0])


@given(st.lists(st.sampled_from("abc"), max_size=60))
def test_words_in_repeats(words):
    assert quality.words_in_repeats([w.encode() for w in words]) == expected(" ".join(words))[5]


def documents(hosts):
    """Rows of hosts with so many good and bad texts."""
    texts = [(host, t) for host, (good, bad) in hosts.items() for t in GOOD[:good] + BAD[:bad]]
    return [(k, t, "en", host, *[None] * 4) for k, (host, t) in enumerate(texts)]


def test_poor_hosts_lose_their_good_documents_too(spark):
    hosts = {"poor": (4, 36), "fine": (38, 2), "also fine": (40, 0), None: (5, 5)} | {f"h{k}": (20, 1) for k in range(9)}
    rows = documents(hosts) + documents({"single": (0, 1)})
    got = {(r["source"], r["base_failed"]): r["kept"] for r in quality.judge(table(spark, rows)).collect()}
    assert not got["poor", False] and not got["poor", True]
    assert got["fine", False] and got["also fine", False] and got[None, False] and not got[None, True]
    out = quality.keep_good(table(spark, rows))
    assert out.columns == table(spark, rows).columns
    assert Counter(r["source"] for r in out.collect()) == {h: g for h, (g, _) in hosts.items() if h != "poor"}


def test_one_failure_does_not_condemn_a_small_host(spark):
    rows = documents({f"h{k}": (30, k % 3) for k in range(12)}) + [
        (9000, BAD[0], None, "tiny", *[None] * 4), (9001, GOOD[0], None, "tiny2", *[None] * 4)]
    rates = {r["source"]: r["host_rate"] for r in quality.judge(table(spark, rows)).collect()}
    assert rates["tiny"] < 0.5 and rates["tiny2"] > 0


def test_the_prior_finds_what_hosts_were_drawn_from():
    rng = np.random.default_rng(5)
    n = rng.integers(1, 400, 4000)
    x = rng.binomial(n, rng.beta(2, 6, len(n)))  # mean 0.25, likeness 1 / (2 + 6 + 1)
    mean, likeness = quality.prior(len(n), n.sum(), (n * n).sum(), x.sum(), (x * x / n).sum())
    assert mean == pytest.approx(0.25, abs=0.02) and likeness == pytest.approx(1 / 9, rel=0.15)
    x = rng.binomial(n, 0.25)
    assert quality.prior(len(n), n.sum(), (n * n).sum(), x.sum(), (x * x / n).sum())[1] < 0.01


def test_empty_table(spark):
    assert quality.judge(table(spark, [])).count() == 0
    assert quality.keep_good(table(spark, [])).count() == 0
