"""Catalogue and report jobs over a folder of monitoring tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sintonia.config import DEFAULT, Tuning
from sintonia.operators import catalog as cat_ops
from sintonia.operators import reports as rep_ops
from sintonia.sources.tables import Tables


def active_outlets(spark: SparkSession, root: str) -> DataFrame:
    """Outlets that are not deleted."""
    return cat_ops.active_outlets(Tables(spark, root).outlets)


def top_clients(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """The client list page: at most ``n`` active clients, lowest ids first."""
    return cat_ops.top_clients(Tables(spark, root).client_accounts, n)


def client_keywords(spark: SparkSession, root: str, tuning: Tuning = DEFAULT) -> DataFrame:
    """Active terms and near terms of every known client account."""
    t = Tables(spark, root)
    return cat_ops.client_keywords(t.keywords, t.client_accounts, tuning=tuning)


def filter_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Active keywords of every filter."""
    return cat_ops.filter_keywords(Tables(spark, root).keywords)


def online_char_counts(spark: SparkSession, root: str) -> DataFrame:
    """Recomputed character counts of online articles against the stored ones."""
    return cat_ops.online_char_counts(Tables(spark, root).online_news)


def outlet_programs(spark: SparkSession, root: str) -> DataFrame:
    """Active programmes of each outlet."""
    return cat_ops.outlet_programs(Tables(spark, root).programs)


def program_rate_card(spark: SparkSession, root: str, tuning: Tuning = DEFAULT) -> DataFrame:
    """Active programmes of known outlets with each rate and audience."""
    t = Tables(spark, root)
    return cat_ops.program_rate_card(t.programs, t.outlets, t.rates, t.audiences, tuning=tuning)


def client_match_counts(spark: SparkSession, root: str, tuning: Tuning = DEFAULT) -> DataFrame:
    """Assigned and keyword-matched stories per client account."""
    t = Tables(spark, root)
    return rep_ops.client_match_counts(t.client_news, t.radio_news, t.keywords, t.client_accounts, tuning=tuning)


def keyword_hit_counts(spark: SparkSession, root: str, tuning: Tuning = DEFAULT) -> DataFrame:
    """Matched stories per keyword, zero for keywords that never match."""
    t = Tables(spark, root)
    return rep_ops.keyword_hit_counts(t.client_news, t.radio_news, t.keywords, tuning=tuning)


def client_outlet_counts(spark: SparkSession, root: str, tuning: Tuning = DEFAULT) -> DataFrame:
    """Matched stories per client and outlet."""
    t = Tables(spark, root)
    return rep_ops.client_outlet_counts(t.client_news, t.radio_news, t.keywords, t.outlets, tuning=tuning)


def story_reach(spark: SparkSession, root: str, tuning: Tuning = DEFAULT) -> DataFrame:
    """Distinct users who see each matched story."""
    t = Tables(spark, root)
    return rep_ops.story_reach(t.user_clients, t.client_news, t.radio_news, t.keywords, tuning=tuning)


def story_reach_approx(spark: SparkSession, root: str, tuning: Tuning = DEFAULT) -> DataFrame:
    """Sketch-based estimate of the users who see each matched story."""
    t = Tables(spark, root)
    return rep_ops.story_reach_approx(t.user_clients, t.client_news, t.radio_news, t.keywords, tuning=tuning)


ACTIVE_OUTLETS_SQL = "SELECT id, name FROM outlets WHERE is_deleted = false"

TOP_CLIENTS_SQL = "SELECT id, name FROM client_accounts WHERE is_deleted = false ORDER BY id LIMIT 1000"

CLIENT_KEYWORDS_SQL = """
SELECT k.client_id, k.id AS keyword_id, k.term, k.near_term FROM keywords k
WHERE k.is_deleted = false AND k.client_id IN (SELECT id FROM client_accounts)
"""

FILTER_KEYWORDS_SQL = """
SELECT filter_id, id AS keyword_id, term FROM keywords WHERE filter_id IS NOT NULL AND is_deleted = false
"""

ONLINE_CHAR_COUNTS_SQL = """
WITH c AS (SELECT id, char_count AS stored,
  CAST(length(body) + length(regexp_replace(body, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')) AS BIGINT) AS computed
  FROM online_news)
SELECT id, stored, computed, stored IS DISTINCT FROM computed AS mismatch FROM c
"""

OUTLET_PROGRAMS_SQL = """
SELECT outlet_id, id AS program_id, name FROM programs WHERE outlet_id IS NOT NULL AND is_deleted = false
"""

PROGRAM_RATE_CARD_SQL = """
SELECT p.id AS program_id, p.name, p.description, o.name AS outlet_name, r.rate, a.audience
FROM programs p JOIN outlets o ON o.id = p.outlet_id
LEFT JOIN rates r ON r.program_id = p.id LEFT JOIN audiences a ON a.program_id = p.id
WHERE p.is_deleted = false
"""

_MATCHED_PAIRS = r"""
kw AS (
  SELECT id AS keyword_id, client_id, term,
         '(?s)' || regexp_replace(regexp_replace(regexp_replace(
             regexp_replace(lower(term), '([.^$|?*+(){}\\])', '\\\1', 'g'),
             '\\\^', '^', 'g'), '%', '.*', 'g'), '_', '.', 'g') AS re
  FROM keywords WHERE term IS NOT NULL AND client_id IS NOT NULL),
cn AS (SELECT DISTINCT client_id, news_id FROM client_news WHERE client_id IS NOT NULL AND news_id IS NOT NULL),
hits AS (
  SELECT DISTINCT cn.client_id, cn.news_id, kw.keyword_id, r.outlet_id
  FROM cn JOIN radio_news r ON r.id = cn.news_id JOIN kw ON kw.client_id = cn.client_id
  WHERE coalesce(regexp_matches(lower(r.title), kw.re), false) OR coalesce(regexp_matches(lower(r.body), kw.re), false)),
pairs AS (SELECT DISTINCT client_id, news_id, outlet_id FROM hits),
users AS (SELECT DISTINCT uc.user_id, p.news_id FROM pairs p
          JOIN user_clients uc ON uc.client_id = p.client_id WHERE uc.user_id IS NOT NULL)
"""

CLIENT_MATCH_COUNTS_SQL = "WITH " + _MATCHED_PAIRS + """,
assigned AS (SELECT client_id, count(*) AS n FROM cn WHERE news_id IN (SELECT id FROM radio_news) GROUP BY client_id),
matched AS (SELECT client_id, count(*) AS n FROM pairs GROUP BY client_id)
SELECT c.id AS client_id, c.name, coalesce(a.n, 0) AS assigned, coalesce(m.n, 0) AS matched
FROM client_accounts c LEFT JOIN assigned a ON a.client_id = c.id LEFT JOIN matched m ON m.client_id = c.id
"""

KEYWORD_HIT_COUNTS_SQL = "WITH " + _MATCHED_PAIRS + """,
per AS (SELECT keyword_id, count(DISTINCT news_id) AS n FROM hits GROUP BY keyword_id)
SELECT k.id AS keyword_id, k.client_id, k.term, coalesce(per.n, 0) AS matched_stories
FROM keywords k LEFT JOIN per ON per.keyword_id = k.id
"""

CLIENT_OUTLET_COUNTS_SQL = "WITH " + _MATCHED_PAIRS + """
SELECT p.client_id, p.outlet_id, o.name AS outlet_name, count(*) AS stories
FROM pairs p LEFT JOIN outlets o ON o.id = p.outlet_id GROUP BY p.client_id, p.outlet_id, o.name
"""

STORY_REACH_SQL = "WITH " + _MATCHED_PAIRS + """
SELECT news_id, count(*) AS users FROM users GROUP BY news_id
"""
