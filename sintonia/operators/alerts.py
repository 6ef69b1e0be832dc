"""Alert digests, alert lookups and story listings for the pagers."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sintonia.config import DEFAULT, Tuning
from sintonia.functions.matching import prepared_terms, story_matches
from sintonia.functions.paths import SHARE_PREFIX, alert_audio_url, player_audio_url
from sintonia.functions.text import format_es
from sintonia.operators.joins import join_small, skew_join
from sintonia.operators.maintenance import with_new_ids
from sintonia.operators.matching import keyword_hits
from sintonia.operators.partitioning import spread
from sintonia.operators.ranking import grouped_row_number

ALERT_PAGE_SIZE = 10
STORY_PAGE_SIZE = 10


def check_page(page: int) -> None:
    if page < 1:
        raise ValueError(f"page numbers start at 1, got {page}")


def outlet_names(outlets: DataFrame) -> DataFrame:
    return outlets.select(F.col("id").alias("outlet_id"), F.col("name").alias("outlet_name"))


def with_outlet_names(rows: DataFrame, outlets: DataFrame, tuning: Tuning = DEFAULT) -> DataFrame:
    """Left join outlet names on ``outlet_id``; the outlet table is probed before broadcast."""
    return join_small(rows, outlet_names(outlets), ["outlet_id"], "left", tuning)


def alerts_enriched(alerts: DataFrame, radio_news: DataFrame, outlets: DataFrame,
                    tuning: Tuning = DEFAULT) -> DataFrame:
    """Every alert with its story's outlet id and name; orphan alerts keep NULLs."""
    stories = radio_news.select(F.col("id").alias("news_id"), "outlet_id")
    rows = alerts.join(stories, "news_id", "left")
    return with_outlet_names(rows, outlets, tuning).select(
        "id", "news_id", "keyword", "raised_at", "outlet_id", "outlet_name")


def first_alert_per_keyword(alerts: DataFrame) -> DataFrame:
    """The highest-id alert of each exact keyword (NULL keywords form one group).

    A max over a struct led by the id is a plain aggregate with map-side partial
    results, so a keyword raised millions of times never lands in one task whole.
    """
    best = alerts.groupBy("keyword").agg(F.max(F.struct("id", "news_id", "raised_at")).alias("b"))
    return best.select("keyword", F.col("b.id").alias("id"), F.col("b.news_id").alias("news_id"),
                       F.col("b.raised_at").alias("raised_at"))


def alert_search(alerts: DataFrame, text: str | None) -> DataFrame:
    """Alerts whose lower-cased keyword contains the lower-cased text as a LIKE pattern.

    An empty or missing text applies no filter at all.
    """
    if not text:
        return alerts
    # The search text is a literal, so Catalyst folds its pattern to a constant and the
    # filter runs as a plain ``contains`` (or one precompiled regex) per alert.
    rows = prepared_terms(alerts.withColumn("_search", F.lit(text)), "_search")
    hit = story_matches(F.lower(F.col("keyword")), F.lit(None).cast("string"), F.col("term_l"),
                        F.col("term_re"), F.col("term_plain"))
    return rows.where(hit).select(*alerts.columns)


def page_rows(df: DataFrame, order: list, page: int, size: int = 10) -> DataFrame:
    """One page of a global order: rows ``(page-1)*size+1 .. page*size``.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps its best
    ``page * size`` rows, so only those reach the final sort.
    """
    check_page(page)
    return df.orderBy(*order).offset((page - 1) * size).limit(size)


def _dedupe_keywords_within(rows: DataFrame, group: list[str]) -> DataFrame:
    w = Window.partitionBy(*group, "keyword").orderBy(F.col("id").desc())
    return rows.withColumn("_k", F.row_number().over(w)).where(F.col("_k") == 1).drop("_k")


def alert_digest(alerts: DataFrame, radio_news: DataFrame, outlets: DataFrame, page: int = 1,
                 text: str | None = None, size: int = ALERT_PAGE_SIZE, prefix: str = SHARE_PREFIX,
                 tuning: Tuning = DEFAULT) -> DataFrame:
    """One page of the alert digest: alerts by id descending, searched by ``text``, paged, and
    then reduced to the highest-id alert per exact keyword within the page.

    The page is a top-k (``TakeOrderedAndProject``), so only ``page * size`` rows per
    task reach the final sort; the story and outlet joins then touch at most ``size``
    alerts.
    """
    check_page(page)
    picked = page_rows(alert_search(alerts, text), [F.col("id").desc()], page, size)
    kept = _dedupe_keywords_within(picked, [])
    enriched = kept.join(radio_news.select(F.col("id").alias("news_id"), "outlet_id"), "news_id", "left")
    enriched = with_outlet_names(enriched, outlets, tuning)
    return enriched.select(
        "id", "news_id", "keyword", "raised_at",
        format_es(F.col("raised_at")).alias("raised_label"),
        "outlet_name",
        alert_audio_url(F.col("audio_path"), prefix).alias("audio_url"),
    )


def alert_digest_all_pages(alerts: DataFrame, radio_news: DataFrame, outlets: DataFrame,
                           size: int = ALERT_PAGE_SIZE, prefix: str = SHARE_PREFIX,
                           tuning: Tuning = DEFAULT) -> DataFrame:
    """Every digest page at once: page = ceil(rank / size) over ids descending, then the
    highest-id alert per exact keyword within each page."""
    ranked = grouped_row_number(alerts, [], [F.col("id").desc()], "_rank")
    paged = ranked.withColumn("page", F.ceil(F.col("_rank") / F.lit(size)).cast("int")).drop("_rank")
    kept = _dedupe_keywords_within(paged, ["page"])
    enriched = kept.join(radio_news.select(F.col("id").alias("news_id"), "outlet_id"), "news_id", "left")
    enriched = with_outlet_names(enriched, outlets, tuning)
    return enriched.select(
        "page", "id", "news_id", "keyword", "outlet_name",
        alert_audio_url(F.col("audio_path"), prefix).alias("audio_url"),
    )


def alert_audio_urls(alerts: DataFrame, prefix: str = SHARE_PREFIX) -> DataFrame:
    return alerts.select("id", "audio_path", player_audio_url(F.col("audio_path"), prefix).alias("audio_url"))


def table_totals(tables: dict[str, DataFrame], size: int = 10) -> DataFrame:
    """Row count and page count of each named table, unfiltered."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("pages", F.ceil(F.col("row_count") / F.lit(size)).cast("long"))


def aired_between(radio_news: DataFrame, start: date, end: date) -> DataFrame:
    """Stories aired from ``start`` 00:00 up to but excluding ``end`` + 1 day.

    A half-open range on the raw timestamp, so Parquet can skip row groups by their
    min/max statistics; NULL airing times never qualify.
    """
    lo = F.lit(start.isoformat()).cast("timestamp_ntz")
    hi = F.lit((end + timedelta(days=1)).isoformat()).cast("timestamp_ntz")
    return radio_news.where((F.col("aired_at") >= lo) & (F.col("aired_at") < hi))


def news_in_date_range(radio_news: DataFrame, outlets: DataFrame, start: date | None = None,
                       end: date | None = None, size: int = STORY_PAGE_SIZE, page: int | None = None,
                       tuning: Tuning = DEFAULT) -> DataFrame:
    """Stories aired from ``start`` 00:00 up to the end of ``end`` (calendar dates, inclusive,
    both defaulting to today), numbered by id and paged; ``page`` keeps one page.
    The half-open range on the raw column is pushed into the Parquet scan."""
    start = start or date.today()
    end = end or date.today()
    picked = aired_between(radio_news, start, end).select("id", "title", "aired_at", "outlet_id")
    numbered = grouped_row_number(picked, [], [F.col("id").asc()], "row_number")
    named = with_outlet_names(numbered, outlets, tuning)
    out = named.select("id", "title", "aired_at", "outlet_name", F.col("row_number").cast("long"),
                       F.ceil(F.col("row_number") / F.lit(size)).cast("long").alias("page"))
    if page is not None:
        check_page(page)
        out = out.where(F.col("page") == page)
    return out


def news_with_outlet(radio_news: DataFrame, outlets: DataFrame, tuning: Tuning = DEFAULT) -> DataFrame:
    """Every story with its outlet's name (NULL when unknown)."""
    return with_outlet_names(radio_news.select("id", "outlet_id", "aired_at"), outlets, tuning).select(
        "id", "outlet_id", "aired_at", "outlet_name")


def alert_keyword_stories(alerts: DataFrame, radio_news: DataFrame, tuning: Tuning = DEFAULT) -> DataFrame:
    """Whether each alert's keyword really occurs in its story (LIKE test on title or body).

    NULL when the keyword or story id is NULL or the story is missing.  Only alerted
    stories' bodies move, and alerts of a story that has very many are split.
    """
    alerted = alerts.where(F.col("news_id").isNotNull()).select(F.col("news_id").alias("id")).distinct()
    stories = spread(join_small(radio_news, alerted, ["id"], "left_semi", tuning), "id", radio_news).select(
        F.col("id").alias("news_id"), F.lit(True).alias("_found_story"),
        F.lower("title").alias("title_l"), F.lower("body").alias("body_l"))
    terms = prepared_terms(alerts.select("id", "news_id", "keyword"), "keyword")
    rows = skew_join(terms, stories, ["news_id"], "left", tuning, salt_cols=["id"])
    test = story_matches(F.col("title_l"), F.col("body_l"), F.col("term_l"), F.col("term_re"),
                         F.col("term_plain"))
    found = F.when(F.col("keyword").isNull() | F.col("_found_story").isNull(), F.lit(None).cast("boolean")
                   ).otherwise(test)
    return rows.select("id", "news_id", "keyword", found.alias("found"))


def same_term(term: Column) -> Column:
    """What two spellings of an alerted term share: lower case, no spaces at the end."""
    return F.rtrim(F.lower(term))


def missing_alerts(alerts: DataFrame, client_news: DataFrame, radio_news: DataFrame, keywords: DataFrame,
                   now: datetime, tuning: Tuning = DEFAULT) -> DataFrame:
    """New alert rows, one per story and term that an assigned client's active keyword finds and no alert names yet.

    ``keyword`` is spelled as under the lowest keyword id that finds it. New ids follow the highest existing
    one. With the rows appended, a second run finds nothing.
    """
    usable = keywords.where(same_term(F.col("term")) != "")
    hits = keyword_hits(client_news, radio_news, usable, active_only=True, tuning=tuning)
    found = hits.groupBy("news_id", same_term(F.col("term")).alias("_same")).agg(
        F.min_by("term", "keyword_id").alias("keyword"))
    known = alerts.select("news_id", same_term(F.col("keyword")).alias("_same"))
    new = found.join(known, ["news_id", "_same"], "left_anti").join(
        radio_news.select(F.col("id").alias("news_id"), "audio_path"), "news_id")
    stamp = F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz")
    return with_new_ids(alerts, new).select("id", "news_id", "keyword", stamp.alias("raised_at"), "audio_path")
