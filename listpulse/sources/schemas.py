"""Declared schemas of the list server's tables.

Every table is read against a declared schema rather than an inferred one, so
that a renamed or retyped column fails the load with a clear error instead of
silently producing NULLs. Timestamps are wall-clock UTC without a zone
(``TIMESTAMP_NTZ``) end to end, so no result depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

_NTZ = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Logical table name -> declared columns. Logical names are the ones used
# throughout the library; the physical name in a store may differ (see
# ``EXPORT_NAMES`` and ``SERVER_DATABASE_NAMES``).
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "mail_domain": _schema(
        ("id", T.LongType()),
        ("mail_host", T.StringType()),
        ("description", T.StringType()),
        ("alias_domain", T.StringType()),
    ),
    "mailinglist": _schema(
        ("id", T.LongType()),
        ("list_id", T.StringType()),
        ("list_name", T.StringType()),
        ("mail_host", T.StringType()),
        ("display_name", T.StringType()),
        ("description", T.StringType()),
        ("emergency", T.BooleanType()),
        ("advertised", T.BooleanType()),
        ("subscription_policy", T.IntegerType()),
        ("created_at", _NTZ),
        ("last_post_at", _NTZ),
    ),
    "membership": _schema(
        ("id", T.LongType()),
        ("list_id", T.StringType()),
        ("role", T.IntegerType()),
        ("address_id", T.LongType()),
        ("user_id", T.LongType()),
        ("bounce_score", T.IntegerType()),
        ("last_bounce_received", _NTZ),
        ("total_warnings_sent", T.IntegerType()),
        ("delivery_status", T.IntegerType()),
        ("moderation_action", T.IntegerType()),
    ),
    "address": _schema(
        ("id", T.LongType()),
        ("email", T.StringType()),
        ("display_name", T.StringType()),
        ("verified_on", _NTZ),
        ("registered_on", _NTZ),
        ("user_id", T.LongType()),
    ),
    "mail_user": _schema(
        ("id", T.LongType()),
        ("display_name", T.StringType()),
        ("created_on", _NTZ),
        ("preferred_address_id", T.LongType()),
        ("is_server_owner", T.BooleanType()),
    ),
    "list_request": _schema(
        ("id", T.LongType()),
        ("mailing_list_id", T.LongType()),
        ("request_type", T.IntegerType()),
        ("request_key", T.StringType()),
        ("data_hash", T.StringType()),
    ),
    "bounceevent": _schema(
        ("id", T.LongType()),
        ("list_id", T.StringType()),
        ("email", T.StringType()),
        ("event_time", _NTZ),
        ("message_id", T.StringType()),
        ("context", T.IntegerType()),
        ("processed", T.BooleanType()),
    ),
    "ban": _schema(
        ("id", T.LongType()),
        ("email", T.StringType()),
        ("list_id", T.StringType()),
    ),
    "headermatch": _schema(
        ("id", T.LongType()),
        ("mailing_list_id", T.LongType()),
        ("header", T.StringType()),
        ("pattern", T.StringType()),
        ("position", T.IntegerType()),
        ("chain", T.StringType()),
        ("tag", T.StringType()),
    ),
    "pended": _schema(
        ("id", T.LongType()),
        ("token", T.StringType()),
        ("pend_type", T.StringType()),
        ("expiration_date", _NTZ),
    ),
    "workflowstate": _schema(
        ("token", T.StringType()),
        ("step", T.StringType()),
        ("data", T.StringType()),
    ),
    # Tables that are only ever counted row by row: no column is required.
    "contentfilter": _schema(),
    "acceptablealias": _schema(),
    "message": _schema(),
    # Landing table of past scrape samples.
    "scrape_history": _schema(
        ("snapshot_ts", _NTZ),
        ("metric", T.StringType()),
        ("series", T.StringType()),
        ("value", T.DoubleType()),
        ("ingested_at", _NTZ),
    ),
}

# The tables that one scrape reads, in the order a scrape touches them.
SERVER_TABLES: tuple[str, ...] = (
    "mail_domain",
    "mailinglist",
    "membership",
    "address",
    "mail_user",
    "list_request",
    "bounceevent",
    "ban",
    "headermatch",
    "pended",
    "workflowstate",
)

# Tables a scrape counts when they are available; exports often leave them out.
OPTIONAL_COUNTED_TABLES: tuple[str, ...] = ("contentfilter", "acceptablealias", "message")

# The columns that a scrape reads. A live server need not have the others.
SCRAPE_COLUMNS: dict[str, tuple[str, ...]] = {
    "mail_domain": (),
    "mailinglist": ("id", "list_id", "mail_host", "emergency", "created_at", "last_post_at"),
    "membership": ("list_id", "role", "address_id", "bounce_score"),
    "address": ("id", "email", "verified_on"),
    "mail_user": (),
    "list_request": ("mailing_list_id", "request_type"),
    "bounceevent": ("list_id", "processed"),
    "ban": ("list_id",),
    "headermatch": ("header",),
    "pended": ("expiration_date",),
    "workflowstate": ("step",),
}

# Physical names in a table export: identical to the logical names.
EXPORT_NAMES: dict[str, str] = {name: name for name in TABLE_SCHEMAS}

# Physical names in the list server's own relational database.
SERVER_DATABASE_NAMES: dict[str, str] = {
    **EXPORT_NAMES,
    "mail_domain": "domain",
    "membership": "member",
    "mail_user": '"user"',
    "list_request": "_request",
}
