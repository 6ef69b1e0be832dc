"""Tuning knobs shared by the jobs.

Defaults are sized for a large cluster; tests shrink them to force the
non-broadcast and salted paths on small data.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Tuning:
    # A join side is broadcast only when a count of it shows at most this many
    # rows and bytes; otherwise the job takes a shuffle join.
    broadcast_max_rows: int = 2_000_000
    broadcast_max_bytes: int = 128 << 20
    # A join key with more rows than this on the large side is split across
    # ``salt_buckets`` tasks, and the matching rows of the other side are replicated.
    hot_key_rows: int = 1_000_000
    salt_buckets: int = 64
    # The ordered keyword list applied to a story body in one pass; longer lists are
    # applied in successive chunks of this many terms.
    highlight_chunk_terms: int = 20_000
    # Terms of one client that travel in one row when keywords are too many to broadcast.
    terms_per_group: int = 256


DEFAULT = Tuning()

# Spark configuration keys that override the default tuning, e.g.
# ``--conf spark.sintonia.hotKeyRows=5000000`` on spark-submit.
CONF_KEYS = {
    "broadcast_max_rows": "spark.sintonia.broadcastMaxRows",
    "broadcast_max_bytes": "spark.sintonia.broadcastMaxBytes",
    "hot_key_rows": "spark.sintonia.hotKeyRows",
    "salt_buckets": "spark.sintonia.saltBuckets",
    "highlight_chunk_terms": "spark.sintonia.highlightChunkTerms",
    "terms_per_group": "spark.sintonia.termsPerGroup",
}


def effective(tuning: Tuning, spark) -> Tuning:
    """``tuning`` itself when it was chosen explicitly; otherwise the defaults with any
    ``spark.sintonia.*`` overrides found in the session's configuration."""
    if tuning is not DEFAULT:
        return tuning
    values = {}
    for field, key in CONF_KEYS.items():
        raw = spark.conf.get(key, None)
        if raw is not None:
            values[field] = int(raw)
    return Tuning(**values) if values else tuning
