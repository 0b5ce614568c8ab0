"""Build small server tables in memory from partial rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listpulse.sources.schemas import TABLE_SCHEMAS
from listpulse.sources.tables import Tables, frame_tables


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = TABLE_SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def tables(spark: SparkSession, **rows: list[dict]) -> Tables:
    """Every server table, empty unless rows are given."""
    names = ["mail_domain", "mailinglist", "membership", "address", "mail_user", "list_request",
             "bounceevent", "ban", "headermatch", "pended", "workflowstate"]
    return frame_tables({n: table(spark, n, rows.get(n, [])) for n in names})
