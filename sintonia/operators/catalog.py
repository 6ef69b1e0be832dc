"""Catalogue lists: outlets, clients, keywords, filters, programmes, users and online news."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sintonia.config import DEFAULT, Tuning
from sintonia.functions.text import utf16_length
from sintonia.operators.joins import join_small

# Role names allowed to read the alert digest.
ALERT_READER_ROLES = ("admin", "auditor")


def active_rows(df: DataFrame, flag: str = "is_deleted") -> DataFrame:
    """Rows whose deletion flag is false; a NULL flag drops the row, as ``flag = 0`` does."""
    return df.where(F.col(flag) == F.lit(False))


def lookup_by_ids(df: DataFrame, ids: DataFrame, key: str = "id") -> DataFrame:
    """Rows whose key is among ``ids`` (a one-column DataFrame), tombstones ignored."""
    wanted = ids.select(F.col(ids.columns[0]).alias(key)).where(F.col(key).isNotNull())
    return df.join(wanted, key, "left_semi")


def active_outlets(outlets: DataFrame) -> DataFrame:
    return active_rows(outlets).select("id", "name")


def top_clients(clients: DataFrame, n: int = 1000) -> DataFrame:
    """Id and name of the ``n`` active clients with the lowest ids (a top-k, not a full sort)."""
    return active_rows(clients).select("id", "name").orderBy("id").limit(n)


def client_keywords(keywords: DataFrame, clients: DataFrame, client_ids: DataFrame | None = None,
                    active_only: bool = True, tuning: Tuning = DEFAULT) -> DataFrame:
    """Terms and near terms of the keywords of known clients (all, or those in ``client_ids``)."""
    k = active_rows(keywords) if active_only else keywords
    known = clients.select(F.col("id").alias("client_id"))
    if client_ids is not None:
        known = known.join(client_ids.select(F.col(client_ids.columns[0]).alias("client_id")), "client_id",
                           "left_semi")
    k = join_small(k, known, ["client_id"], "left_semi", tuning)
    return k.select("client_id", F.col("id").alias("keyword_id"), "term", "near_term")


def filter_keywords(keywords: DataFrame, filter_ids: DataFrame | None = None) -> DataFrame:
    """Active keywords of every filter (or of the filters in ``filter_ids``)."""
    k = active_rows(keywords).where(F.col("filter_id").isNotNull())
    if filter_ids is not None:
        k = k.join(filter_ids.select(F.col(filter_ids.columns[0]).alias("filter_id")), "filter_id", "left_semi")
    return k.select("filter_id", F.col("id").alias("keyword_id"), "term")


def filters_by_client(filters: DataFrame, client_filters: DataFrame, tuning: Tuning = DEFAULT) -> DataFrame:
    """Active filters linked to each client: client_id, filter_id, name, description."""
    f = active_rows(filters).select(F.col("id").alias("filter_id"), "name", "description")
    links = client_filters.where(F.col("client_id").isNotNull() & F.col("filter_id").isNotNull())
    return join_small(links, f, ["filter_id"], "inner", tuning).select("client_id", "filter_id", "name",
                                                                     "description")


def user_roles(users: DataFrame, roles: DataFrame, tuning: Tuning = DEFAULT) -> DataFrame:
    """Id, username and role name of every user whose role is known."""
    r = roles.select(F.col("id").alias("role_id"), F.col("name").alias("role"))
    return join_small(users, r, ["role_id"], "inner", tuning).select(
        F.col("id").alias("user_id"), "username", "role")


def user_access(users: DataFrame, roles: DataFrame, user_clients: DataFrame,
                tuning: Tuning = DEFAULT) -> DataFrame:
    """Per user with a known role: role name, whether a client is linked and whether the
    role may read alerts.  Password columns are never read."""
    named = user_roles(users, roles, tuning)
    linked = user_clients.where(F.col("client_id").isNotNull()).groupBy("user_id").agg(
        F.min("client_id").alias("primary_client_id"))
    out = named.join(linked, "user_id", "left")
    return out.select(
        "user_id", "username", "role", "primary_client_id",
        F.col("primary_client_id").isNotNull().alias("has_client"),
        F.col("role").isin(*ALERT_READER_ROLES).alias("can_read_alerts"),
    )


def online_news_with_outlet(online_news: DataFrame, online_outlets: DataFrame,
                            tuning: Tuning = DEFAULT) -> DataFrame:
    """Articles with their online outlet's name: orphans drop, deleted outlets still name theirs."""
    names = online_outlets.select(F.col("id").alias("outlet_id"), F.col("name").alias("outlet_name"))
    rows = join_small(online_news, names, ["outlet_id"], "inner", tuning)
    return rows.select("id", "title", "outlet_name", "outlet_label", "published_on")


def online_char_counts(online_news: DataFrame) -> DataFrame:
    """Recomputed UTF-16 length of each body against the stored count."""
    computed = utf16_length(F.col("body"))
    stored = F.col("char_count")
    return online_news.select(
        "id", stored.alias("stored"), computed.alias("computed"),
        (~stored.eqNullSafe(computed)).alias("mismatch"),
    )


def outlet_programs(programs: DataFrame, outlet_ids: DataFrame | None = None) -> DataFrame:
    """Active programmes of each outlet (or of the outlets in ``outlet_ids``)."""
    p = active_rows(programs).where(F.col("outlet_id").isNotNull())
    if outlet_ids is not None:
        p = p.join(outlet_ids.select(F.col(outlet_ids.columns[0]).alias("outlet_id")), "outlet_id", "left_semi")
    return p.select("outlet_id", F.col("id").alias("program_id"), "name")


def program_rate_card(programs: DataFrame, outlets: DataFrame, rates: DataFrame, audiences: DataFrame,
                      tuning: Tuning = DEFAULT) -> DataFrame:
    """Active programmes of known outlets with each of their rates and audiences.

    Several rates and audiences multiply rows, as the underlying joins do; a programme
    with neither keeps one row of NULLs.  A rate's own outlet id is not consulted.
    """
    p = active_rows(programs).select(F.col("id").alias("program_id"), "name", "description", "outlet_id")
    names = outlets.select(F.col("id").alias("outlet_id"), F.col("name").alias("outlet_name"))
    p = join_small(p, names, ["outlet_id"], "inner", tuning)
    r = rates.where(F.col("program_id").isNotNull()).select("program_id", "rate")
    a = audiences.where(F.col("program_id").isNotNull()).select("program_id", "audience")
    return (p.join(r, "program_id", "left").join(a, "program_id", "left")
            .select("program_id", "name", "description", "outlet_name", "rate", "audience"))
