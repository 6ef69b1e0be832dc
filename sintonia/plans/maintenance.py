"""Table-maintenance jobs: apply a batch to a table and persist the new contents.

Each job takes the current table(s) and a batch as DataFrames, writes the new
contents to a fresh folder (by default under the session's checkpoint folder, see
:mod:`sintonia.session`) and returns what it wrote, read back from storage.  Inputs
are never overwritten, so a failed or repeated run leaves the previous version
intact.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sintonia.operators import maintenance as maint
from sintonia.session import new_output_dir
from sintonia.sources.sinks import write_snapshot, write_table
from sintonia.sources.schemas import MONITORING_TABLES
from sintonia.sources.tables import Tables


def append_keywords(spark: SparkSession, keywords: DataFrame, batch: DataFrame,
                    out_dir: str | None = None) -> DataFrame:
    """Append keywords (client_id, filter_id, term, near_term, seq) with dense ids in ``seq``
    order and a false flag; writes and returns the new keyword table."""
    out = out_dir or new_output_dir(spark, "keywords")
    new = maint.append_rows(keywords, batch, [F.col("seq").asc()])
    return write_table(new, out)


def append_clients_if_absent(spark: SparkSession, clients: DataFrame, batch: DataFrame,
                             out_dir: str | None = None) -> DataFrame:
    """Add clients (name, seq) whose name key is new, first in ``seq`` order winning."""
    out = out_dir or new_output_dir(spark, "client_accounts")
    new = maint.append_if_absent(clients, batch, "name", "seq")
    return write_table(new, out)


def add_programs_with_rates(spark: SparkSession, programs: DataFrame, rates: DataFrame,
                            audiences: DataFrame, batch: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Create programmes (source_id, name, outlet_id, description, rate, audience) with dense
    ids in ``source_id`` order and hand each new id to its rate and audience rows.

    Writes programs, rates and audiences under ``out_dir`` and returns one row per new
    programme: program_id, source_id, name, outlet_id, rate, audience.
    """
    out = out_dir or new_output_dir(spark, "programs")
    numbered, new_programs, children = maint.append_with_children(
        programs, batch, [F.col("source_id").asc()],
        {
            "rates": (rates, {"outlet_id": F.col("outlet_id"), "program_id": F.col("new_id"),
                              "rate": F.col("rate")}),
            "audiences": (audiences, {"program_id": F.col("new_id"), "audience": F.col("audience")}),
        },
    )
    numbered = numbered.checkpoint()
    write_table(new_programs, f"{out}/programs")
    write_table(children["rates"], f"{out}/rates")
    write_table(children["audiences"], f"{out}/audiences")
    return numbered.select(F.col("new_id").alias("program_id"), "source_id", "name", "outlet_id", "rate",
                           "audience")


def add_filters_for_clients(spark: SparkSession, filters: DataFrame, client_filters: DataFrame,
                            batch: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Create filters (source_id, name, description, client_id) with dense ids in ``source_id``
    order and link each to its client.

    Writes filters and client_filters under ``out_dir`` and returns one row per new filter:
    filter_id, source_id, name, client_id, description, is_deleted.  A filter without a client
    gets no link.
    """
    out = out_dir or new_output_dir(spark, "filters")
    numbered, new_filters, children = maint.append_with_children(
        filters, batch, [F.col("source_id").asc()],
        {"client_filters": (client_filters.limit(0), {"client_id": F.col("client_id"), "filter_id": F.col("new_id")})})
    numbered = numbered.checkpoint()
    write_table(new_filters, f"{out}/filters")
    links = children["client_filters"].where(F.col("client_id").isNotNull())
    write_table(client_filters.unionByName(links), f"{out}/client_filters")
    return numbered.select(F.col("new_id").alias("filter_id"), "source_id", "name", "client_id", "description",
                           F.lit(False).alias("is_deleted"))


def update_programs(spark: SparkSession, programs: DataFrame, changes: DataFrame,
                    out_dir: str | None = None) -> DataFrame:
    """Apply (seq, id, name, description) edits, the highest ``seq`` per id winning."""
    out = out_dir or new_output_dir(spark, "programs")
    new = maint.update_by_key(programs, changes, ["name", "description"], "seq")
    return write_table(new, out)


def soft_delete_keywords(spark: SparkSession, keywords: DataFrame, ids: DataFrame,
                         out_dir: str | None = None) -> DataFrame:
    """Flag the listed keywords as deleted.  Writes the new table to ``out_dir/keywords`` and
    the requested ids that were not found to ``out_dir/missing``; returns the table."""
    out = out_dir or new_output_dir(spark, "keywords")
    write_table(maint.missing_ids(keywords, ids), f"{out}/missing")
    return write_table(maint.soft_delete(keywords, ids), f"{out}/keywords")


def delete_clients_cascade(spark: SparkSession, clients: DataFrame, keywords: DataFrame, ids: DataFrame,
                           out_dir: str | None = None) -> DataFrame:
    """Flag the listed clients and all their keywords; writes both tables and returns
    (table_name, id, is_deleted) for every row of both."""
    out = out_dir or new_output_dir(spark, "client_delete")
    new_clients, new_keywords = maint.soft_delete_cascade(clients, keywords, ids)
    c = write_table(new_clients, f"{out}/client_accounts")
    k = write_table(new_keywords, f"{out}/keywords")
    return (c.select(F.lit("client_accounts").alias("table_name"), "id", "is_deleted")
            .unionByName(k.select(F.lit("keywords").alias("table_name"), "id", "is_deleted")))


def hard_delete_online_news(spark: SparkSession, online_news: DataFrame, ids: DataFrame,
                            out_dir: str | None = None) -> DataFrame:
    """Remove the listed online articles; writes and returns the remaining table."""
    out = out_dir or new_output_dir(spark, "online_news")
    return write_table(maint.hard_delete(online_news, ids), out)


def ingest_online_news(spark: SparkSession, online_news: DataFrame, raw: DataFrame, now: datetime,
                       out_dir: str | None = None) -> DataFrame:
    """Check submitted articles, append the good ones (``out_dir/online_news``) and
    quarantine the rest with their error (``out_dir/quarantine``); returns the
    per-post report (post_id, accepted, error, char_count)."""
    out = out_dir or new_output_dir(spark, "online_ingest")
    report, new_table, quarantine = maint.ingest_online_news(online_news, raw, now)
    report = write_table(report, f"{out}/report")
    write_table(new_table, f"{out}/online_news")
    write_table(quarantine, f"{out}/quarantine")
    return report


def register_fragments(spark: SparkSession, fragments: DataFrame, requests: DataFrame, now: datetime,
                       out_dir: str | None = None) -> DataFrame:
    """Record clip fragments with dense ids; writes the new fragment table and returns the
    registered rows."""
    out = out_dir or new_output_dir(spark, "fragments")
    registered, new_table = maint.register_fragments(fragments, requests, now)
    registered = write_table(registered, f"{out}/registered")
    write_table(new_table, f"{out}/fragments")
    return registered


def merge_duplicate_clients(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge client accounts entered twice; writes the four updated tables under ``out_dir``.

    Stories, users and keywords go to the account with the lowest id, and the others are flagged
    deleted. Returns, for every account, its state afterwards: client_id, kept_id, is_deleted and
    its numbers of stories, users and keywords. A second run on the new tables merges nothing.
    """
    out = out_dir or new_output_dir(spark, "merged_clients")
    t = Tables(spark, root)
    merged = write_table(maint.duplicate_clients(t.client_accounts), f"{out}/merged")
    clients = write_table(maint.soft_delete(t.client_accounts, merged.select("client_id")), f"{out}/client_accounts.parquet")
    state = clients.select(F.col("id").alias("client_id"), "is_deleted").join(merged, "client_id", "left")
    counted = {"client_news": ("stories", F.count_distinct("news_id")), "user_clients": ("users", F.count_distinct("user_id")),
               "keywords": ("keywords", F.count(F.lit(1)))}
    for name, (column, number) in counted.items():
        table = write_table(maint.relinked(t[name], merged), f"{out}/{name}.parquet")
        state = state.join(table.groupBy("client_id").agg(number.alias(column)), "client_id", "left")
    return state.select("client_id", F.coalesce("kept_id", "client_id").alias("kept_id"), "is_deleted",
                        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c, _ in counted.values()))


def snapshot_tables(spark: SparkSession, root: str, out_dir: str | None = None,
                    names: tuple[str, ...] = MONITORING_TABLES) -> DataFrame:
    """Read every monitoring table by its declared schema and write it unchanged to a new
    folder, fact tables partitioned by date.  Returns (table_name, row_count) counted
    from the written copies."""
    out = out_dir or new_output_dir(spark, "snapshot")
    tables = Tables(spark, root)
    counts = None
    for name in names:
        written = write_snapshot(tables[name], name, f"{out}/{name}")
        part = written.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        counts = part if counts is None else counts.unionByName(part)
    return counts


SNAPSHOT_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in MONITORING_TABLES)


MERGE_DUPLICATE_CLIENTS_SQL = """
WITH named AS (SELECT id, rtrim(lower(name), ' ') AS name FROM client_accounts WHERE is_deleted = false),
moved AS (SELECT id, min(id) OVER (PARTITION BY name) AS kept_id FROM named WHERE name <> ''),
kept AS (SELECT c.id, coalesce(m.kept_id, c.id) AS kept_id, c.is_deleted OR coalesce(m.kept_id <> c.id, false) AS is_deleted
         FROM client_accounts c LEFT JOIN moved m ON m.id = c.id),
s AS (SELECT k.kept_id AS id, count(DISTINCT news_id) AS n FROM client_news t JOIN kept k ON k.id = t.client_id GROUP BY 1),
u AS (SELECT k.kept_id AS id, count(DISTINCT user_id) AS n FROM user_clients t JOIN kept k ON k.id = t.client_id GROUP BY 1),
w AS (SELECT k.kept_id AS id, count(*) AS n FROM keywords t JOIN kept k ON k.id = t.client_id GROUP BY 1)
SELECT k.id AS client_id, k.kept_id, k.is_deleted, coalesce(s.n, 0) AS stories, coalesce(u.n, 0) AS users, coalesce(w.n, 0) AS keywords
FROM kept k LEFT JOIN s ON s.id = k.id LEFT JOIN u ON u.id = k.id LEFT JOIN w ON w.id = k.id
"""
