"""Quality rules judged for whole hosts as well as for single documents.

Each document is measured and tested against simple rules. One failure says little about a
document, but a host on which most documents fail the same rule is a poor source, so its other
documents go too. On a host with few documents the share of failures is mostly chance: it is
drawn towards the share over all hosts by a beta prior. How strongly, the hosts themselves tell,
by how much more they differ than chance explains.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sintonia.llm.frames import free_name, saved, text_or_empty
from sintonia.operators.joins import join_small

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
VERDICTS = ("base_failed", "host_documents", "host_rate", "kept")
SYMBOLS = b"#*$%&|<>"
WINDOW = 5

#: Failures of these rules drop a document by itself; all count against its host.
BASE_RULES = {
    "short": "n_words < 10",
    "repetitive": "100 * n_repeat_words > 20 * n_words",
}
HOST_RULES = BASE_RULES | {
    "symbols": "10 * n_symbols > n_words",
    "fragments": "word_chars < 2 * n_words",
    "repeated lines": "10 * n_dup_lines > 3 * n_lines",
}
#: A host goes when more of its documents than this are expected to fail one rule.
LIMIT = 0.5


def words_in_repeats(words: list, window: int = WINDOW) -> int:
    """The words that lie in a run of ``window`` words which occurs at least twice."""
    starts = len(words) - window + 1
    if starts < 2:
        return 0
    numbers: dict = {}
    word = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    # Runs are numbered word by word: equal numbers mean equal runs, without a hash.
    run = word[:starts]
    for k in range(1, window):
        _, run = np.unique(run * len(numbers) + word[k:starts + k], return_inverse=True)
    again = np.bincount(run)[run] > 1
    covered = np.zeros(len(words) + 1, np.int64)
    covered[:starts] += again
    covered[window:] -= again
    return int(np.count_nonzero(np.cumsum(covered)))


def measure(text: bytes) -> tuple[int, ...]:
    """The ``MEASURES`` of a UTF-8 text; words are runs without ASCII white space."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    inner = np.count_nonzero(np.frombuffer(text, np.int8) < -64)  # bytes 2, 3, ... of a character
    return (len(words), sum(map(len, words)) - int(inner), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), words_in_repeats(words))


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the ``MEASURES`` of each text; NULL counts as empty. Columns of these names are replaced."""
    def column(texts: pa.Array) -> pa.Array:
        rows = np.array([measure(t.as_py()) for t in texts.cast(pa.binary())], np.int64).reshape(-1, len(MEASURES))
        return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], list(MEASURES))

    made = F.arrow_udf(column, ", ".join(f"{m} long" for m in MEASURES))(text_or_empty(text_col))
    others = [F.col(c) for c in docs.columns if c not in MEASURES]
    together = free_name(docs, "measures")
    return docs.select(*others, made.alias(together)).select(*others, f"{together}.*")


def host_rates(rows: DataFrame, host_col: str = "source") -> DataFrame:
    """Each host's ``host_documents`` and ``host_rate``: of all rules, the highest share of its
    documents that is expected to fail, between the measured share and that over all hosts."""
    names = [f"f{k}" for k in range(len(HOST_RULES))]
    hosts = saved(rows.where(F.col(host_col).isNotNull()).groupBy(host_col).agg(
        F.count(F.lit(1)).alias("host_documents"),
        *(F.count_if(F.expr(rule)).alias(f) for f, rule in zip(names, HOST_RULES.values()))))
    n = F.col("host_documents")
    # One row: what the moments of the beta prior take from all hosts.
    total = hosts.agg(F.count(F.lit(1)).alias("hosts"), F.sum(n).alias("n"), F.sum(n * n.cast("double")).alias("nn"),
                      *(F.sum(f).alias(f) for f in names),
                      *(F.sum(F.col(f) * F.col(f).cast("double") / n).alias(f"{f}_sq") for f in names)).first()
    shares = []
    for f in names:
        overall, likeness = prior(total["hosts"], total["n"] or 0, total["nn"] or 0, total[f] or 0, total[f"{f}_sq"] or 0)
        weight = n * likeness / (1 + (n - 1) * likeness)
        shares.append(weight * F.col(f) / n + (1 - weight) * overall)
    return hosts.select(host_col, "host_documents", F.greatest(*shares).alias("host_rate"))


def prior(hosts: int, n: float, nn: float, failed: float, failed_sq: float) -> tuple[float, float]:
    """The beta prior of a rule: its mean, and how alike documents of one host are (0 to 1).

    From the moments of hosts with n_i documents and x_i failures: ``n`` and ``failed`` are
    their sums, ``nn`` the sum of n_i**2 and ``failed_sq`` that of x_i**2 / n_i. A likeness r
    stands for a prior as strong as 1 / r - 1 documents: 0 means that hosts differ by chance only.
    """
    if not 0 < failed < n:
        return (failed / n if n else 0.0), 0.0
    mean = failed / n
    spread = (failed_sq - failed * mean) / (mean * (1 - mean))
    room = n - nn / n - (hosts - 1)
    return mean, min(1.0, max(0.0, (spread - (hosts - 1)) / room)) if room > 0 else 0.0


def judged(rows: DataFrame, hosts: DataFrame, host_col: str = "source") -> DataFrame:
    """Measured ``rows`` with the ``VERDICTS``: ``kept`` is true when a document passes the base
    rules and its host's rate is at most ``LIMIT``. Without a host, only the base rules count."""
    rows = rows.drop(*VERDICTS)
    failed = F.expr(" or ".join(BASE_RULES.values()))
    return join_small(rows, hosts, [host_col], "left").select(
        *rows.columns, failed.alias("base_failed"), "host_documents", "host_rate",
        (~failed & (F.coalesce("host_rate", F.lit(0.0)) <= LIMIT)).alias("kept"))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Each document's id, host, ``MEASURES`` and ``VERDICTS``.

    Repeated rows count each time. An empty table stays empty.
    """
    rows = saved(measured(docs.select(id_col, host_col, text_col), text_col).drop(text_col))
    return judged(rows, host_rates(rows, host_col), host_col)


def keep_good(docs: DataFrame, text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The rows of ``docs`` that are ``kept``, with their own columns.

    Texts are measured twice, for their hosts and for themselves, rather than stored in between.
    """
    hosts = host_rates(measured(docs.select(host_col, text_col), text_col), host_col)
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    rows = docs.select(row, F.col(host_col).alias("host"), F.col(text_col).alias("text"))
    kept = judged(measured(rows), hosts.withColumnRenamed(host_col, "host"), "host").where("kept")
    return kept.select("row.*")
