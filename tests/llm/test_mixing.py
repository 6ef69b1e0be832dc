import re
from collections import defaultdict

import numpy as np
import pytest
from rows import odd_rows, prose, table

from sintonia.llm import mixing


def _targets(sizes):
    """Shares by weight; those above their limit stop there and the rest is shared again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: k % 3 + 1 for k, s in enumerate(names)}
    fixed, total = {}, sum(sizes.values())
    while True:
        free = [s for s in names if s not in fixed]
        left = total - sum(fixed.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if share[s] > 3 * sizes[s]]
        if not over:
            return fixed | share
        fixed |= {s: 3 * sizes[s] for s in over}


@pytest.mark.parametrize("rows", [odd_rows(), [
    (i, prose(i, 5 + i * 37 % 90), None, ("big" if i % 3 else f"s{i % 11}") if i % 50 else None, *[None] * 4)
    for i in range(3000)]], ids=["odd", "many"])
def test_each_source_comes_near_its_target(spark, rows):
    got = mixing.mix(table(spark, rows)).collect()
    size = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    assert sorted((repr(r["doc_id"]), r["size"]) for r in got) == sorted((repr(r[0]), size(r[1])) for r in rows)
    sizes, largest = defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r[3]] += size(r[1])
        largest[r[3]] = max(largest[r[3]], size(r[1]))
    want = _targets(sizes)
    source, taken = {r[0]: r[3] for r in rows}, defaultdict(int)
    for r in got:
        assert r["taken"] == r["copies"] * r["size"] and 0 <= r["copies"] <= 3
        assert r["target"] == pytest.approx(want[source[r["doc_id"]]])
        taken[source[r["doc_id"]]] += r["taken"]
    for s in want:
        assert abs(taken[s] - want[s]) <= largest[s] + 1e-6
    again = mixing.mix(table(spark, rows, parts=5)).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, got))


def test_the_flight_keeps_both_totals_and_leaves_two_open():
    rng = np.random.default_rng(1)
    p, x = rng.random(500), rng.integers(0, 900, 500).astype(float)
    q = mixing.flight(p, x, rng.random(500))
    assert ((q > 0) & (q < 1)).sum() <= 2
    assert q.sum() == pytest.approx(p.sum()) and (q * x).sum() == pytest.approx((p * x).sum())


def test_the_flight_is_unbiased():
    p, x = np.array([0.2, 0.5, 0.7, 0.4, 0.9]), np.array([5.0, 1, 3, 3, 8])
    rng = np.random.default_rng(2)
    mean = sum(mixing.flight(p, x, rng.random(5)) for _ in range(4000)) / 4000
    assert mean == pytest.approx(p, abs=0.03)


def test_the_mix_repeats_rows_and_keeps_their_columns(spark):
    docs = table(spark, [(i, prose(i, 10), "en", "ab"[i > 20], *[None] * 4) for i in range(60)])
    copies = {r["doc_id"]: r["copies"] for r in mixing.mix(docs).collect()}
    out = mixing.mixed(docs)
    assert out.columns == docs.columns
    assert {r["doc_id"]: r["count"] for r in out.groupBy("doc_id").count().collect()} == {i: n for i, n in copies.items() if n}


def test_empty_table(spark):
    assert mixing.mix(table(spark, [])).count() == 0
    assert mixing.mixed(table(spark, [])).count() == 0
