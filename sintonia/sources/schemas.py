"""Declared schemas of the monitoring tables.

Every reader in the library applies one of these schemas instead of inferring
types, so a file whose column types drift fails at scan time rather than
silently producing strings or nulls downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


LONG = T.LongType()
STRING = T.StringType()
BOOL = T.BooleanType()
DOUBLE = T.DoubleType()
DATE = T.DateType()
TS = T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    # Transcribed radio stories: the bulk of the bytes.
    "radio_news": _schema(
        ("id", LONG), ("title", STRING), ("body", STRING), ("outlet_id", LONG),
        ("aired_at", TS), ("uploaded_at", TS), ("duration", DOUBLE), ("slot_id", LONG),
        ("audio_url", STRING), ("audio_path", STRING),
    ),
    # Assignment of stories to client accounts: the most rows.
    "client_news": _schema(("client_id", LONG), ("news_id", LONG)),
    "client_accounts": _schema(("id", LONG), ("name", STRING), ("is_deleted", BOOL)),
    "user_clients": _schema(("user_id", LONG), ("client_id", LONG)),
    "keywords": _schema(
        ("id", LONG), ("client_id", LONG), ("filter_id", LONG), ("term", STRING),
        ("near_term", STRING), ("is_deleted", BOOL),
    ),
    "outlets": _schema(("id", LONG), ("name", STRING), ("is_deleted", BOOL)),
    "alerts": _schema(
        ("id", LONG), ("news_id", LONG), ("keyword", STRING), ("raised_at", TS),
        ("audio_path", STRING),
    ),
    "programs": _schema(
        ("id", LONG), ("name", STRING), ("outlet_id", LONG), ("description", STRING),
        ("is_deleted", BOOL),
    ),
    "rates": _schema(("outlet_id", LONG), ("program_id", LONG), ("rate", DOUBLE)),
    "audiences": _schema(("program_id", LONG), ("audience", DOUBLE)),
    "online_news": _schema(
        ("id", LONG), ("outlet_id", LONG), ("title", STRING), ("body", STRING),
        ("link", STRING), ("outlet_label", STRING), ("published_on", DATE),
        ("uploaded_at", TS), ("char_count", LONG),
    ),
    # Listing of the recording archive; paths are relative to the archive root.
    "recordings": _schema(("path", STRING), ("name", STRING), ("size", LONG)),
    # Tables of the wider data model that other jobs accept as inputs.
    "users": _schema(("id", LONG), ("username", STRING), ("role_id", LONG), ("logo", STRING)),
    "roles": _schema(("id", LONG), ("name", STRING)),
    "filters": _schema(
        ("id", LONG), ("name", STRING), ("description", STRING), ("is_deleted", BOOL),
    ),
    "client_filters": _schema(("client_id", LONG), ("filter_id", LONG)),
    "online_outlets": _schema(
        ("id", LONG), ("name", STRING), ("link", STRING), ("created_on", DATE),
        ("audiences", STRING), ("rates", STRING), ("is_deleted", BOOL),
    ),
    "fragments": _schema(
        ("id", LONG), ("news_id", LONG), ("slot_id", LONG), ("start_time", STRING),
        ("end_time", STRING), ("description", STRING), ("selected_text", STRING),
        ("aired_on", DATE), ("uploaded_at", TS), ("clip_url", STRING),
    ),
    "clip_requests": _schema(
        ("id", LONG), ("url", STRING), ("start_minute", STRING), ("start_second", STRING),
        ("end_minute", STRING), ("end_second", STRING),
    ),
}

# The twelve tables a monitoring deployment stores and snapshots.
MONITORING_TABLES = (
    "radio_news", "client_news", "client_accounts", "user_clients", "keywords", "outlets",
    "alerts", "programs", "rates", "audiences", "online_news", "recordings",
)

# Fact tables and the column whose calendar date partitions their snapshots.
DATE_PARTITIONS = {
    "radio_news": "aired_at",
    "alerts": "raised_at",
    "online_news": "published_on",
}
