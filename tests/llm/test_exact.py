import hashlib
import re

from rows import SCHEMA, odd_rows, prose, table

from sintonia.llm import exact


def _expected(rows):
    groups, out = {}, []
    for r in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or ""), []).append(r[0])
    seen = set()
    for text, ids in groups.items():
        known = [i for i in ids if i is not None]
        keep = min(known) if known else None
        for i in ids:
            out.append((i, keep, len(ids), i == keep and text not in seen, hashlib.sha256(text.encode()).hexdigest()))
            if i == keep:
                seen.add(text)
    return sorted(out, key=repr)


def _got(df):
    return sorted((tuple(r) for r in df.select("doc_id", *exact.ADDED).collect()), key=repr)


def test_groups_match_a_plain_comparison(spark):
    assert _got(exact.mark_duplicates(table(spark))) == _expected(odd_rows())


def test_a_text_with_a_third_of_all_rows(spark):
    rows = [(i, "one and the same" if i % 3 == 0 else prose(i % 200, 8), None, None, None, None, None, None)
            for i in range(900, 0, -1)]
    assert _got(exact.mark_duplicates(table(spark, rows))) == _expected(rows)


def test_dropping_leaves_one_whole_row_for_each_text(spark):
    left = exact.drop_duplicates(table(spark))
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t, in left.select("text").collect()]
    assert len(texts) == len(set(texts)) == len({e[4] for e in _expected(odd_rows())})
    assert left.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    assert "clash" in {kept for kept, in left.select("kept").collect()}


def test_empty_table(spark):
    assert exact.mark_duplicates(table(spark, [])).count() == 0
