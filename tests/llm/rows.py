"""Made-up documents with the odd cases that every operator has to take."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, f long, size string"

WORDS = ("amber basket cedar dune ember falcon garnet harbor island jasper kettle lantern meadow nectar orchid "
         "pebble quarry ribbon saddle timber umbra velvet walnut yonder zephyr").split()


def prose(seed: int, words: int) -> str:
    """Made-up prose that differs for each seed."""
    out, state = [], seed * 2654435761 % 2**32 or 1
    for _ in range(words):
        state = (state * 1103515245 + 12345) % 2**31
        out.append(WORDS[state // 65536 % len(WORDS)] + "aeiou"[state // 97 % 5])
    return " ".join(out)


def odd_rows() -> list[tuple]:
    base = prose(1, 60)
    texts = [base, base, base.replace(" ", "\n\t ", 3), base.upper(), None, "", " \n", "12 34 !!", "é", "Ünï çödé 漢字 🙂",
             prose(2, 20_000), "x" * 120_000, base + " tail", "a b", "a  b", "don't  stop\r\n\r\n  now ", " a b "]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 3}" if i % 5 else None, None, "clash", i, None)
            for i, t in enumerate(texts)]
    return rows + [rows[0], rows[4], (None, base, None, None, 1, None, None, None), (None, None, None, None, 1, None, None, None)]


def table(spark, rows=None, parts: int = 3):
    return spark.createDataFrame(odd_rows() if rows is None else rows, SCHEMA).repartition(parts)
