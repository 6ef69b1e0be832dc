import re
from itertools import permutations

import numpy as np
from rows import odd_rows, prose, table

from sintonia.llm import filters


def failing(text, doc_id, earlier):
    """The letters of the filters that a document fails, by plain string work."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {letter for letter, failed in zip("ABCDE", (
        len(words) < 100, 100 * len(set(words)) < 80 * len(words),
        100 * len(re.findall("[A-Z]", text)) > 10 * len(text), re.search(r"[#$%&*|]", text),
        any(doc_id is None or other < doc_id for other in earlier))) if failed}


def expected(rows, labels):
    """Applies the filters of every order one after another to the documents themselves."""
    docs = []
    for i, text, lang, *_ in rows:
        ids = [r[0] for r in rows if (r[1] or "") == (text or "") and r[0] is not None]
        mine = [(q, t) for d, q, t in labels if d == i and i is not None]
        docs.append((lang or "", failing(text or "", i, ids), any(q == 1 for q, _ in mine), any(t == 1 for _, t in mine)))
    out = {}
    for part in {d[0] for d in docs}:
        removed_ever = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = gone = [d for d in docs if d[0] == part]
            for step, f in enumerate(order, 1):
                gone, left = [d for d in left if f in d[1]], [d for d in left if f not in d[1]]
                all_failing = [d for d in docs if d[0] == part and f in d[1]]
                removed_ever[f] += len(gone)
                out[part, "".join(order), step] = (
                    len(left), len(gone), len(all_failing) - len(gone), sum(d[1] == {f} for d in all_failing),
                    sum(d[2] for d in gone), sum(d[3] for d in gone))
        for part_, order, step in list(out):
            if part_ == part:
                out[part_, order, step] += (removed_ever[order[step - 1]],)
    return out


def test_equals_filtering_the_documents_in_every_order(spark):
    # Made-up texts and labels: copies across languages, repeated and missing ids, labels that disagree.
    many = " ".join(f"word{k}" for k in range(150))
    texts = [many, many, many + " #", "A" * 30 + " " + many, "AB " * 200, "ABC", many.upper(), prose(3, 300), many + " |", many]
    rows = odd_rows() + [(50 + k % 7, t, "de" if k % 2 else "", None, *[None] * 4) for k, t in enumerate(texts * 2)]
    labels = [(k, k % 2, k % 3 % 2) for k in range(0, 60, 2)] + [(4, 1, None), (4, None, 1), (None, 1, 1), (999, 1, 1)]
    got = filters.audit(filters.failures(table(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")))
    assert {tuple(r[:3]): tuple(r[3:]) for r in got.collect()} == expected(rows, labels)
    assert got.count() == 3 * 120 * 5


def test_survivors_of_every_set():
    cells = np.random.default_rng(3).integers(0, 99, (32, 3))
    for active, left in enumerate(filters.survivors(cells)):
        assert left.tolist() == sum(cells[m] for m in range(32) if not m & active).tolist()


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filters.audit(filters.failures(table(spark, []), none)).count() == 0
    one = filters.audit(filters.failures(table(spark, [(1, None, None, *[None] * 5)]), none)).collect()
    assert len(one) == 600 and {r["part"] for r in one} == {""} and {r["kept"] for r in one} == {0, 1}
