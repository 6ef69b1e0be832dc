"""Keyword-feed jobs over a folder of monitoring tables.

Each job takes a Spark session and the folder holding the tables and returns a
lazy DataFrame.  The ``*_SQL`` constants state the same results in plain SQL over
views named after the tables (DuckDB dialect); the test suite runs both and
compares them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sintonia.config import DEFAULT, Tuning
from sintonia.operators import feed as feed_ops
from sintonia.operators import matching as match_ops
from sintonia.session import new_output_dir
from sintonia.sources.sinks import write_json_lines
from sintonia.sources.tables import Tables


def news_feed(spark: SparkSession, root: str, page: int = 1, tuning: Tuning = DEFAULT) -> DataFrame:
    """Page ``page`` of every user's rendered keyword feed (20 stories per user)."""
    feed_ops.check_page(page)
    t = Tables(spark, root)
    return feed_ops.news_feed(t.user_clients, t.client_news, t.radio_news, t.outlets, t.keywords,
                              page=page, tuning=tuning)


def export_feed_json(spark: SparkSession, root: str, out_dir: str | None = None, page: int = 1,
                     tuning: Tuning = DEFAULT) -> DataFrame:
    """Write one page of every user's rendered feed as JSON lines (NULL fields kept) to a new
    folder, and return the written objects with their user_id and rank."""
    out = out_dir or new_output_dir(spark, "feed_json")
    lines = write_json_lines(news_feed(spark, root, page=page, tuning=tuning), out)
    return lines.select(
        F.get_json_object("json", "$.user_id").cast("long").alias("user_id"),
        F.get_json_object("json", "$.rank").cast("int").alias("rank"),
        "json",
    )


def feed_totals(spark: SparkSession, root: str, tuning: Tuning = DEFAULT) -> DataFrame:
    """Per user: matched routes, distinct matched stories and number of 20-row pages."""
    t = Tables(spark, root)
    return feed_ops.feed_totals(t.user_clients, t.client_news, t.radio_news, t.keywords, tuning=tuning)


def feed_page(spark: SparkSession, root: str, page: int = 2, tuning: Tuning = DEFAULT) -> DataFrame:
    """Ranks of one feed page (default page 2, ranks 21..40) for every user."""
    t = Tables(spark, root)
    return feed_ops.feed_page(t.user_clients, t.client_news, t.radio_news, t.keywords, page=page,
                              tuning=tuning)


def ranked_feed_all_pages(spark: SparkSession, root: str, tuning: Tuning = DEFAULT) -> DataFrame:
    """Every user's whole ranked feed with rank and page number."""
    t = Tables(spark, root)
    return feed_ops.ranked_feed(t.user_clients, t.client_news, t.radio_news, t.keywords, tuning=tuning)


def keyword_hits(spark: SparkSession, root: str, tuning: Tuning = DEFAULT) -> DataFrame:
    """Every matching (client, assigned story, keyword) triple."""
    t = Tables(spark, root)
    return match_ops.keyword_hits(t.client_news, t.radio_news, t.keywords, tuning=tuning)


def matched_assignments(spark: SparkSession, root: str, tuning: Tuning = DEFAULT) -> DataFrame:
    """Distinct matched client–story assignments with the number of matching keywords."""
    t = Tables(spark, root)
    return match_ops.matched_assignments(t.client_news, t.radio_news, t.keywords, tuning=tuning)


def matched_assignments_active(spark: SparkSession, root: str, tuning: Tuning = DEFAULT) -> DataFrame:
    """As :func:`matched_assignments`, counting only keywords whose flag is false."""
    t = Tables(spark, root)
    return match_ops.matched_assignments(t.client_news, t.radio_news, t.keywords, active_only=True,
                                         tuning=tuning)


def entitled_news(spark: SparkSession, root: str, tuning: Tuning = DEFAULT) -> DataFrame:
    """Stories each user may see, per route through a client, before keyword tests."""
    t = Tables(spark, root)
    return match_ops.entitled_news(t.user_clients, t.client_news, t.radio_news, tuning=tuning)


def distinct_matches(spark: SparkSession, root: str, tuning: Tuning = DEFAULT) -> DataFrame:
    """One row per user and matched story."""
    t = Tables(spark, root)
    return match_ops.distinct_matches(t.user_clients, t.client_news, t.radio_news, t.keywords,
                                      tuning=tuning).select("user_id", "news_id")


def primary_client(spark: SparkSession, root: str) -> DataFrame:
    """The client whose keywords highlight each user's feed."""
    return feed_ops.primary_client(Tables(spark, root).user_clients)


def keyword_lists(spark: SparkSession, root: str) -> DataFrame:
    """Each client's ordered keyword terms."""
    return feed_ops.keyword_lists(Tables(spark, root).keywords)


# SQL statement of the keyword test shared by the cross-check queries below: the
# LIKE pattern becomes a regular expression ('%' any run, '_' one character, '[..]'
# kept as a class, other regex characters escaped) searched in lower-cased text.
MATCH_SQL = r"""
kw AS (
  SELECT id AS keyword_id, client_id, term, is_deleted, lower(term) AS lt,
         '(?s)' || regexp_replace(regexp_replace(regexp_replace(
             regexp_replace(lower(term), '([.^$|?*+(){}\\])', '\\\1', 'g'),
             '\\\^', '^', 'g'), '%', '.*', 'g'), '_', '.', 'g') AS re
  FROM keywords WHERE term IS NOT NULL AND client_id IS NOT NULL
),
st AS (SELECT id AS news_id, aired_at, outlet_id, lower(title) AS tl, lower(body) AS bl FROM radio_news),
cn AS (SELECT DISTINCT client_id, news_id FROM client_news WHERE client_id IS NOT NULL AND news_id IS NOT NULL),
hits AS (
  SELECT DISTINCT cn.client_id, cn.news_id, kw.keyword_id, kw.term, kw.is_deleted, st.aired_at, st.outlet_id
  FROM cn JOIN st ON st.news_id = cn.news_id JOIN kw ON kw.client_id = cn.client_id
  WHERE coalesce(regexp_matches(st.tl, kw.re), false) OR coalesce(regexp_matches(st.bl, kw.re), false)
),
pairs AS (SELECT client_id, news_id, any_value(aired_at) AS aired_at, any_value(outlet_id) AS outlet_id,
                 count(DISTINCT keyword_id) AS n_keywords FROM hits GROUP BY client_id, news_id),
uc AS (SELECT DISTINCT user_id, client_id FROM user_clients WHERE user_id IS NOT NULL AND client_id IS NOT NULL),
um AS (SELECT uc.user_id, p.client_id, p.news_id, p.aired_at FROM pairs p JOIN uc ON uc.client_id = p.client_id),
dm AS (SELECT DISTINCT user_id, news_id, aired_at FROM um),
ranked AS (SELECT user_id, news_id, aired_at,
           row_number() OVER (PARTITION BY user_id ORDER BY aired_at DESC NULLS LAST, news_id DESC) AS rank
           FROM dm)
"""

KEYWORD_HITS_SQL = "WITH " + MATCH_SQL + """
SELECT client_id, news_id, keyword_id, term, is_deleted FROM hits
"""

MATCHED_ASSIGNMENTS_SQL = "WITH " + MATCH_SQL + """
SELECT client_id, news_id, n_keywords FROM pairs
"""

MATCHED_ASSIGNMENTS_ACTIVE_SQL = "WITH " + MATCH_SQL + """
SELECT client_id, news_id, count(DISTINCT keyword_id) AS n_keywords FROM hits
WHERE is_deleted = false GROUP BY client_id, news_id
"""

DISTINCT_MATCHES_SQL = "WITH " + MATCH_SQL + """
SELECT user_id, news_id FROM dm
"""

FEED_TOTALS_SQL = "WITH " + MATCH_SQL + """,
users AS (SELECT DISTINCT user_id FROM user_clients WHERE user_id IS NOT NULL),
agg AS (SELECT user_id, count(*) AS total, count(DISTINCT news_id) AS distinct_total FROM um GROUP BY user_id)
SELECT u.user_id, coalesce(a.total, 0) AS total, coalesce(a.distinct_total, 0) AS distinct_total,
       CAST(ceil(coalesce(a.total, 0) / 20.0) AS BIGINT) AS pages
FROM users u LEFT JOIN agg a USING (user_id)
"""

FEED_PAGE_SQL = "WITH " + MATCH_SQL + """
SELECT user_id, rank, news_id, aired_at FROM ranked WHERE rank BETWEEN 21 AND 40
"""

RANKED_FEED_ALL_PAGES_SQL = "WITH " + MATCH_SQL + """
SELECT user_id, news_id, rank, CAST(ceil(rank / 20.0) AS INTEGER) AS page FROM ranked
"""

ENTITLED_NEWS_SQL = """
SELECT DISTINCT uc.user_id, cn.client_id, cn.news_id, r.aired_at
FROM user_clients uc JOIN client_news cn ON cn.client_id = uc.client_id
JOIN radio_news r ON r.id = cn.news_id
WHERE uc.user_id IS NOT NULL
"""

PRIMARY_CLIENT_SQL = """
SELECT user_id, min(client_id) AS client_id FROM user_clients WHERE user_id IS NOT NULL GROUP BY user_id
"""

KEYWORD_LISTS_SQL = """
SELECT client_id, list(term ORDER BY id) AS terms FROM keywords WHERE client_id IS NOT NULL GROUP BY client_id
"""

# The rendered feed: page 1 rows with outlet, Spanish label and highlighted snippet.
NEWS_FEED_SQL = "WITH " + MATCH_SQL + r""",
p1 AS (SELECT user_id, rank, news_id FROM ranked WHERE rank <= 20),
prim AS (SELECT user_id, min(client_id) AS client_id FROM user_clients WHERE user_id IS NOT NULL GROUP BY user_id),
lists AS (SELECT client_id, list(term ORDER BY id) FILTER (WHERE term IS NOT NULL AND term <> '') AS terms
          FROM keywords GROUP BY client_id),
base AS (
  SELECT p1.user_id, p1.rank, p1.news_id, r.title, o.name AS outlet_name, r.aired_at,
         CASE WHEN length(r.body) > 250 THEN substr(r.body, 1, 250) || '...' ELSE r.body END AS snip,
         coalesce(l.terms, []) AS terms
  FROM p1 JOIN radio_news r ON r.id = p1.news_id
  LEFT JOIN outlets o ON o.id = r.outlet_id
  LEFT JOIN prim ON prim.user_id = p1.user_id
  LEFT JOIN lists l ON l.client_id = prim.client_id
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, news_id, title, outlet_name, aired_at,
       (['domingo','lunes','martes','miércoles','jueves','viernes','sábado'])[dayofweek(aired_at) + 1]
         || ' - ' || strftime(aired_at, '%Y-%m-%d %H:%M:%S') AS aired_label,
       list_reduce(list_prepend(snip, terms), lambda acc, t:
         regexp_replace(acc, '(?i)' || regexp_replace(t, '([.^$|?*+()\[\]{}\\])', '\\\1', 'g'),
                        '<span class="highlight">\0</span>', 'g')) AS snippet
FROM base
"""
