"""Coverage jobs: what clients' matched stories amount to, and mentions that were overlooked."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sintonia.config import DEFAULT, Tuning
from sintonia.operators import alerts as alert_ops
from sintonia.operators import matching as match_ops
from sintonia.operators import maintenance, places, reports
from sintonia.plans.feed import MATCH_SQL
from sintonia.session import new_output_dir
from sintonia.sources.sinks import write_table
from sintonia.sources.tables import Tables


def assign_named_stories(spark: SparkSession, root: str, out_dir: str | None = None,
                         tuning: Tuning = DEFAULT) -> DataFrame:
    """Stories that name a client they are not assigned to; also writes the extended assignments.

    Under ``out_dir``, ``named`` holds the rows returned and ``client_news`` the whole new table.
    """
    out = out_dir or new_output_dir(spark, "client_news")
    t = Tables(spark, root)
    named = write_table(match_ops.named_stories(t.client_news, t.radio_news, t.client_accounts, tuning), f"{out}/named")
    write_table(t.client_news.unionByName(named.select("client_id", "news_id")), f"{out}/client_news")
    return named


def raise_alerts(spark: SparkSession, root: str, now: datetime | None = None, out_dir: str | None = None,
                 tuning: Tuning = DEFAULT) -> DataFrame:
    """Alerts for keyword mentions that have none, raised ``now``; also writes the extended alert table.

    Under ``out_dir``, ``raised`` holds the rows returned and ``alerts`` the whole new table.
    """
    out = out_dir or new_output_dir(spark, "alerts")
    t = Tables(spark, root)
    raised = write_table(alert_ops.missing_alerts(t.alerts, t.client_news, t.radio_news, t.keywords,
                                                  now or datetime.now(), tuning), f"{out}/raised")
    write_table(t.alerts.unionByName(raised), f"{out}/alerts")
    return raised


def client_coverage_surges(spark: SparkSession, root: str, tuning: Tuning = DEFAULT) -> DataFrame:
    """Each client's matched stories per air date and their daily average over the week before."""
    t = Tables(spark, root)
    return reports.coverage_surges(t.client_news, t.radio_news, t.keywords, tuning=tuning)


def outlet_programme_coverage(spark: SparkSession, root: str, tuning: Tuning = DEFAULT) -> DataFrame:
    """Matched stories per client and programme, and what they would cost on the rate card."""
    t = Tables(spark, root)
    return reports.programme_coverage(t.client_news, t.radio_news, t.keywords, t.programs, t.outlets, t.rates, tuning)


def assign_online_articles(spark: SparkSession, root: str, out_dir: str | None = None, tuning: Tuning = DEFAULT) -> DataFrame:
    """Online articles by the clients whose keywords they contain; written as a new table of assignments."""
    t = Tables(spark, root)
    return write_table(match_ops.named_articles(t.online_news, t.keywords, tuning), out_dir or new_output_dir(spark, "client_articles"))


def near_term_hits(spark: SparkSession, root: str, tuning: Tuning = DEFAULT) -> DataFrame:
    """Keyword mentions with the distance to the keyword's near term, to tell real mentions from chance ones."""
    t = Tables(spark, root)
    return places.near_terms(t.client_news, t.radio_news, t.keywords, tuning)


def mention_clips(spark: SparkSession, root: str, out_dir: str | None = None, tuning: Tuning = DEFAULT) -> DataFrame:
    """Clips of every moment a client is mentioned in its stories' audio; also writes them as cut requests.

    Under ``out_dir``, ``clips`` holds the rows returned and ``requests`` what the clip planner takes.
    """
    out = out_dir or new_output_dir(spark, "mention_clips")
    t = Tables(spark, root)
    clips = write_table(places.mention_clips(t.client_news, t.radio_news, t.keywords, tuning=tuning), f"{out}/clips")
    write_table(maintenance.with_new_ids(spark.range(0), places.cut_requests(clips)), f"{out}/requests")
    return clips


def keyword_suggestions(spark: SparkSession, root: str, tuning: Tuning = DEFAULT) -> DataFrame:
    """Up to 20 new keywords for each client: words typical of its stories that its keywords lack."""
    t = Tables(spark, root)
    return reports.keyword_suggestions(t.client_news, t.radio_news, t.keywords, tuning=tuning)


ASSIGN_NAMED_STORIES_SQL = """
WITH c AS (SELECT id, lower(trim(name, ' ')) AS name FROM client_accounts WHERE is_deleted = false AND trim(name, ' ') <> ''),
n AS (SELECT c.id AS client_id, r.id AS news_id, coalesce(contains(lower(r.title), c.name), false) AS in_title,
             coalesce(contains(lower(r.body), c.name), false) AS in_body
      FROM c CROSS JOIN radio_news r)
SELECT client_id, news_id, in_title FROM n
WHERE (in_title OR in_body)
  AND NOT EXISTS (SELECT 1 FROM client_news a WHERE a.client_id = n.client_id AND a.news_id = n.news_id)
"""

CLIENT_COVERAGE_SURGES_SQL = "WITH " + MATCH_SQL + """,
daily AS (SELECT client_id, CAST(aired_at AS DATE) AS aired_on, count(*) AS stories
          FROM pairs WHERE aired_at IS NOT NULL GROUP BY ALL)
SELECT d.client_id, d.aired_on, d.stories,
       (SELECT coalesce(sum(e.stories), 0) FROM daily e WHERE e.client_id = d.client_id
          AND e.aired_on BETWEEN d.aired_on - 7 AND d.aired_on - 1) / 7.0 AS previous_average
FROM daily d
"""

OUTLET_PROGRAMME_COVERAGE_SQL = "WITH " + MATCH_SQL + """,
counts AS (SELECT p.client_id, r.slot_id, count(*) AS stories FROM pairs p JOIN radio_news r ON r.id = p.news_id GROUP BY ALL),
card AS (SELECT program_id, min(rate) AS low, max(rate) AS high FROM rates GROUP BY program_id),
listed AS (SELECT id FROM programs WHERE is_deleted = false AND outlet_id IN (SELECT id FROM outlets))
SELECT c.client_id, c.slot_id AS program_id, p.name AS program_name, p.outlet_id, c.stories,
       card.low AS lowest_rate, card.high AS highest_rate, c.stories * card.low AS lowest_cost,
       c.stories * card.high AS highest_cost
FROM counts c LEFT JOIN programs p ON p.id = c.slot_id LEFT JOIN listed l ON l.id = c.slot_id
LEFT JOIN card ON card.program_id = l.id
"""

ASSIGN_ONLINE_ARTICLES_SQL = "WITH " + MATCH_SQL + """,
found AS (
  SELECT k.client_id, o.id AS article_id, k.keyword_id, coalesce(regexp_matches(lower(o.title), k.re), false) AS in_title,
         coalesce(regexp_matches(lower(o.body), k.re), false) AS in_body
  FROM online_news o CROSS JOIN kw k WHERE k.is_deleted = false AND trim(k.term, ' ') <> '')
SELECT client_id, article_id, count(DISTINCT keyword_id) AS n_keywords, bool_or(in_title) AS in_title
FROM found WHERE in_title OR in_body GROUP BY client_id, article_id
"""

KEYWORD_SUGGESTIONS_SQL = r"""
WITH w AS (SELECT id AS news_id, unnest(list_distinct(regexp_extract_all(lower(concat_ws(' ', title, body)), '\p{L}+'))) AS word
           FROM radio_news),
a AS (SELECT DISTINCT client_id, news_id FROM client_news WHERE client_id IS NOT NULL AND news_id IN (SELECT id FROM radio_news)),
total AS (SELECT word, count(*) AS n FROM w GROUP BY word),
size AS (SELECT client_id, count(*) AS n FROM a GROUP BY client_id),
own AS (SELECT client_id, word, count(*) AS n FROM a JOIN w USING (news_id) GROUP BY ALL),
scored AS (SELECT o.client_id, o.word, o.n AS client_stories, t.n AS all_stories,
                  o.n * (SELECT count(*) FROM radio_news) - t.n * s.n AS score
           FROM own o JOIN total t USING (word) JOIN size s USING (client_id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY score DESC, word COLLATE "C") AS rank
           FROM scored s WHERE score > 0 AND NOT EXISTS (
             SELECT 1 FROM keywords k WHERE k.client_id = s.client_id AND contains(lower(k.term), s.word)))
SELECT client_id, CAST(rank AS INTEGER) AS rank, word, client_stories, all_stories, score FROM ranked WHERE rank <= 20
"""
