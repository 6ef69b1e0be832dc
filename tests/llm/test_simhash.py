import random

import xxhash
from rows import odd_rows, prose, table

from sintonia.llm import simhash


def _plain(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in __import__("re").split(r"[\x20\x09-\x0D]+", low) if w]
    parts = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << k for k in range(64) if sum(h >> k & 1 for h in hashes) * 2 > len(hashes)) if hashes else 0


def _groups(prints):
    """Smallest member reachable over at most three differing bits, by comparing all pairs."""
    prints, root = sorted(prints), {}
    for f in prints:
        if f not in root:
            root[f], todo = f, [f]
            while todo:
                a = todo.pop()
                for b in prints:
                    if b not in root and (a ^ b).bit_count() <= 3:
                        root[b] = f
                        todo.append(b)
    return root


def test_fingerprints_and_groups_match_all_pairs(spark):
    rows = odd_rows()
    prints = {(r[0], r[1]): _plain(r[1]) for r in rows}
    root = _groups(set(prints.values()))
    ids = {}
    for (i, _), f in prints.items():
        if i is not None:
            ids[root[f]] = min(i, ids.get(root[f], i))
    want = sorted(((r[0], f"{prints[r[0], r[1]]:016x}", ids.get(root[prints[r[0], r[1]]])) for r in rows), key=repr)
    got = simhash.near_duplicates(table(spark))
    assert sorted(map(tuple, got.collect()), key=repr) == want


def test_links_connect_exactly_the_close_fingerprints(spark):
    pick = random.Random(5)
    prints = {0, 2**64 - 1, 7, 15, 1 << 63 | 1 << 31 | 1}
    for _ in range(60):
        f = pick.getrandbits(64)
        prints.add(f)
        for _ in range(pick.choice((0, 1, 6))):
            g = f
            for bit in pick.sample(range(64), pick.choice((1, 2, 3, 3, 4, 5))):
                g ^= 1 << bit
            prints.add(g)
            f = pick.choice((f, g))
    signed = lambda f: f - 2**64 if f >= 2**63 else f
    found = simhash.links(spark.createDataFrame([(signed(f),) for f in prints], "f long"))
    pairs = [(a % 2**64, b % 2**64) for a, b in found.select("a", "b").collect()]
    assert all((a ^ b).bit_count() <= 3 for a, b in pairs)
    parent = {f: f for f in prints}

    def top(f):
        while parent[f] != f:
            f = parent[f]
        return f
    for a, b in pairs:
        parent[max(top(a), top(b))] = min(top(a), top(b))
    assert {f: top(f) for f in prints} == _groups(prints)


def test_one_document_of_each_group_stays(spark):
    docs = table(spark, [r for r in odd_rows() if r[0] is not None][:17])
    groups = {c for c, in simhash.near_duplicates(docs).select("component_id").collect()}
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(i for i, in left.select("doc_id").collect()) == sorted(groups)


def test_one_row_stays_whatever_the_ids(spark):
    # Made-up rows: an id with two texts, near copies without an id, and rows that repeat whole.
    a, b, c = prose(1, 90), prose(2, 90), prose(3, 90)
    rows = [(2, a), (5, a), (5, b), (7, b), (None, c), (None, c), (None, c + " "), (9, prose(4, 90)), (9, prose(4, 90)), (None, a)]
    left = simhash.drop_near_duplicates(table(spark, [(i, t, *[None] * 6) for i, t in rows]))
    got = [(r["doc_id"], r["text"].strip()) for r in left.collect()]
    assert sorted(got, key=repr) == sorted([(2, a), (5, b), (None, c), (9, prose(4, 90))], key=repr)


def test_empty_table(spark):
    assert simhash.near_duplicates(table(spark, [])).count() == 0
