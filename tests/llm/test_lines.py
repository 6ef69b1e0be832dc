from rows import odd_rows, prose, table

from sintonia.llm import lines


def _one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[at + (len(a) >= len(b)):] == b[at + (len(b) >= len(a)):]


def _plain(rows):
    """Compares every line with every earlier one."""
    found, placed = set(), sorted({((r[0] is not None, r[0] or 0), n, line) for r in rows
                                   for n, line in enumerate((r[1] or "").split("\n")) if line.strip()})
    for doc, n, line in placed:
        near = min((p[:2] for p in placed if p[:2] <= (doc, n) and _one_edit(p[2], line)))
        if near != (doc, n):
            found.add((doc[1] if doc[0] else None, n, near[0][1] if near[0][0] else None, near[1]))
    return sorted(found, key=repr)


def test_repeats_match_a_plain_comparison(spark):
    first = prose(9, 12)
    near = [first, first[:-1], first[1:], first + "x", first[:30] + first[31:], first[:30] + "#" + first[31:],
            first[:30] + "##" + first[32:], first.replace("a", "b", 1), first[:5] + "é" + first[5:], "aaaaaaaaaaaaa",
            "aaaaaaaaaaaaaa", "aaaaaaaaaaaab", "short", "short", "", "a", "b", "ab", "c d", "é", "shirt", first, "page number 1 of 9", "page number 2 of 9"]
    rows = [(i, "\n".join(near[i % len(near):] + [prose(i, 9)]), *[None] * 6) for i in range(25)]
    got = lines.repeated_lines(table(spark, rows))
    assert sorted(map(tuple, got.collect()), key=repr) == _plain(rows)


def test_odd_rows(spark):
    rows = [r for r in odd_rows() if r[0] is None or r[0] != 11]
    got = lines.repeated_lines(table(spark, rows))
    assert sorted(map(tuple, got.collect()), key=repr) == _plain(rows)
    assert lines.repeated_lines(table(spark, [])).count() == 0


def test_long_lines(spark):
    long = prose(4, 12_000)
    rows = [(1, long, *[None] * 6), (2, long[:50_000] + long[50_001:], *[None] * 6), (3, long[:70_000] + "--" + long[70_000:], *[None] * 6)]
    assert [tuple(r) for r in lines.repeated_lines(table(spark, rows)).collect()] == [(2, 0, 1, 0)]


def test_dropping(spark):
    rows = [(1, "this line is here twice\nand this one is not", *[None] * 6), (2, "this line is here twice!\nok", *[None] * 6),
            (3, None, *[None] * 6)]
    out = lines.drop_repeated_lines(table(spark, rows))
    assert {r["doc_id"]: r["text"] for r in out.collect()} == {1: rows[0][1], 2: "ok", 3: None}
    assert out.columns == table(spark, rows).columns


def test_short_lines_can_be_left_to_exact_repeats(spark):
    rows = [(1, "Read more\n今日は晴れ。\n\n \t", *[None] * 6), (2, "Read more\nRead mode\n今日は晴れ。\n\n \t", *[None] * 6)]
    assert sorted(map(tuple, lines.repeated_lines(table(spark, rows), shortest=12).collect())) == [(2, 0, 1, 0), (2, 2, 1, 1)]
