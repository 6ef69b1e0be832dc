"""Data-quality and coverage jobs over a folder of monitoring tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sintonia.config import DEFAULT, Tuning
from sintonia.operators import quality as q_ops
from sintonia.plans.feed import MATCH_SQL
from sintonia.sources.tables import Tables


def redelivered_stories(spark: SparkSession, root: str, tuning: Tuning = DEFAULT) -> DataFrame:
    """Stories that repeat an earlier story's title and body under a new id."""
    return q_ops.redelivered_stories(Tables(spark, root).radio_news, tuning)


def outlet_daily_volume(spark: SparkSession, root: str, tuning: Tuning = DEFAULT) -> DataFrame:
    """Stories and aired seconds per outlet and day."""
    t = Tables(spark, root)
    return q_ops.outlet_daily_volume(t.radio_news, t.outlets, tuning)


def upload_lag_by_outlet(spark: SparkSession, root: str) -> DataFrame:
    """Late uploads and the largest upload lag per outlet."""
    return q_ops.upload_lag_by_outlet(Tables(spark, root).radio_news)


def keyword_activity(spark: SparkSession, root: str, tuning: Tuning = DEFAULT) -> DataFrame:
    """Stories each keyword matched and the first and last airing among them."""
    t = Tables(spark, root)
    return q_ops.keyword_activity(t.client_news, t.radio_news, t.keywords, tuning)


def alert_lag_by_outlet(spark: SparkSession, root: str, tuning: Tuning = DEFAULT) -> DataFrame:
    """Alerts per story outlet, how many came late after airing, and the largest lag."""
    t = Tables(spark, root)
    return q_ops.alert_lag_by_outlet(t.alerts, t.radio_news, t.outlets, tuning=tuning)


def alert_first_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per alerted story, the first alert, its keyword and the lag from airing to it."""
    t = Tables(spark, root)
    return q_ops.alert_first_lag(t.alerts, t.radio_news)


def broken_links(spark: SparkSession, root: str) -> DataFrame:
    """Per column that refers to another table: its rows, NULLs, and values that lead nowhere."""
    return q_ops.broken_links(Tables(spark, root))


REDELIVERED_STORIES_SQL = """
WITH g AS (SELECT title, body, min(id) AS first_id, count(*) AS copies FROM radio_news
           WHERE body IS NOT NULL GROUP BY title, body HAVING count(*) > 1)
SELECT r.id, g.first_id, g.copies, r.outlet_id
FROM radio_news r JOIN g ON g.body = r.body AND g.title IS NOT DISTINCT FROM r.title
WHERE r.id <> g.first_id
"""

OUTLET_DAILY_VOLUME_SQL = """
WITH d AS (SELECT outlet_id, CAST(aired_at AS DATE) AS aired_on, count(*) AS stories, sum(duration) AS seconds
           FROM radio_news GROUP BY ALL)
SELECT d.outlet_id, o.name AS outlet_name, d.aired_on, d.stories, d.seconds
FROM d LEFT JOIN outlets o ON o.id = d.outlet_id
"""

UPLOAD_LAG_BY_OUTLET_SQL = """
WITH t AS (SELECT outlet_id, epoch_us(uploaded_at) / 1000000.0 - epoch_us(aired_at) / 1000000.0 AS lag_s
           FROM radio_news WHERE aired_at IS NOT NULL AND uploaded_at IS NOT NULL)
SELECT outlet_id, count(*) AS stories, CAST(sum(CASE WHEN lag_s > 86400 THEN 1 ELSE 0 END) AS BIGINT) AS late,
       CAST(max(lag_s) AS DOUBLE) AS max_lag_s
FROM t GROUP BY outlet_id
"""

KEYWORD_ACTIVITY_SQL = "WITH " + MATCH_SQL + """,
per AS (SELECT keyword_id, count(*) AS n, min(aired_at) AS first_aired, max(aired_at) AS last_aired
        FROM hits GROUP BY keyword_id)
SELECT k.id AS keyword_id, k.client_id, k.term, k.is_deleted, coalesce(per.n, 0) AS matched_stories,
       per.first_aired, per.last_aired
FROM keywords k LEFT JOIN per ON per.keyword_id = k.id
"""

ALERT_LAG_BY_OUTLET_SQL = """
WITH l AS (
  SELECT r.outlet_id, epoch_us(a.raised_at) / 1000000.0 - epoch_us(r.aired_at) / 1000000.0 AS lag_s
  FROM alerts a JOIN radio_news r ON r.id = a.news_id
  WHERE a.raised_at IS NOT NULL AND r.aired_at IS NOT NULL),
per AS (SELECT outlet_id, count(*) AS alerts, CAST(sum(CASE WHEN lag_s > 3600 THEN 1 ELSE 0 END) AS BIGINT) AS late,
               CAST(max(lag_s) AS DOUBLE) AS max_lag_s FROM l GROUP BY outlet_id)
SELECT per.outlet_id, o.name AS outlet_name, per.alerts, per.late, per.max_lag_s
FROM per LEFT JOIN outlets o ON o.id = per.outlet_id
"""

ALERT_FIRST_LAG_SQL = """
WITH f AS (
  SELECT news_id, id, keyword, raised_at, count(*) OVER (PARTITION BY news_id) AS alerts
  FROM alerts WHERE news_id IS NOT NULL AND raised_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY news_id ORDER BY raised_at, id) = 1)
SELECT f.news_id, r.outlet_id, r.aired_at, f.raised_at AS first_raised_at, f.id AS first_alert_id, f.keyword,
       f.alerts, epoch_us(f.raised_at) / 1000000.0 - epoch_us(r.aired_at) / 1000000.0 AS lag_s
FROM f JOIN radio_news r ON r.id = f.news_id
"""

BROKEN_LINKS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{parent}' AS parent, count(*) AS row_count,
       count(*) FILTER ({column} IS NULL) AS null_count,
       count(*) FILTER ({column} NOT IN (SELECT id FROM {parent})) AS orphan_count,
       count(DISTINCT {column}) FILTER ({column} NOT IN (SELECT id FROM {parent})) AS missing_ids FROM {table}"""
    for table, column, parent in q_ops.REFERENCES)
