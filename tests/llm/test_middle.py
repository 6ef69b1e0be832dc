import hashlib
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from rows import odd_rows, prose, table

from sintonia.llm import middle

# Made-up texts with what makes cutting hard: wide characters, odd line ends, marks in the text.
TEXTS = ["", None, "\n", "\n\n\n", "one line", "one\n", "a\nb", "é\n漢字\n🙂🙂\nend", "no <S> here\nbut there", "<<P\n>S>\n<M", "\r\n \n",
         "ß" * 3000 + "\n" + "🙂" * 10, prose(4, 9000).replace(" ", "\n"), "tail <M>", "x<\nS>\nP>"]


def expected(doc_id, text, unit="line", share=100, suffix_first=50):
    """The same by plain string work on characters."""
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "line" else list(text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")) or h[2] % 100 >= share:
        return len(units), "plain", None, None, text
    if h[3] % 100 < suffix_first:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("options", [{}, {"unit": "character"}, {"share": 40, "suffix_first": 80}])
def test_equals_plain_string_work_and_restores(spark, options):
    rows = [(i, t, *[None] * 6) for i, t in enumerate(TEXTS * 12)] + odd_rows()
    out = middle.rearrange(table(spark, rows), **options).withColumn(
        "back", middle.restored(F.col("output"), F.col("form"))).collect()
    assert len(out) == len(rows)
    for r in out:
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == expected(
            r["doc_id"], r["text"], **options), r["doc_id"]
        assert r["back"] == (r["text"] or "")
    assert len({r["form"] for r in out}) == 3


@given(st.text(st.sampled_from("aé漢🙂\n")))
def test_positions_convert_both_ways(text):
    wide = middle.WideCharacters.of(np.frombuffer(text.encode(), np.uint8))
    characters = np.arange(len(text) + 1)
    offsets = [len(text[:k].encode()) for k in characters]
    assert wide.offsets(characters).tolist() == offsets
    assert wide.characters(np.array(offsets)).tolist() == characters.tolist()


def test_columns_and_empty_table(spark):
    out = middle.rearrange(table(spark, []))
    assert out.columns == [*table(spark, []).columns, *middle.ADDED] and out.count() == 0
    with pytest.raises(ValueError):
        middle.rearrange(table(spark, []), unit="word")
