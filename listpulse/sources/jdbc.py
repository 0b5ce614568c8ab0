"""Read the list server's live relational database over JDBC, read-only.

Only the columns of a scrape are asked for. Large tables can be split into
parallel range scans on a numeric key, so that no single task pulls a whole
table. Filters and column selections are pushed into the generated SQL by
Spark. A database that does not answer in time fails the read, so that a scrape
reports it as down instead of waiting.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from listpulse.sources.schemas import SCRAPE_COLUMNS, SERVER_DATABASE_NAMES
from listpulse.sources.tables import Tables

# Seconds to connect, and for the database to answer a query.
CONNECT_SECONDS = 10
QUERY_SECONDS = 300


@dataclass(frozen=True)
class RangeSplit:
    """Parallel scan of one table: ``column`` between ``lower`` and ``upper`` in ``parts`` slices."""

    column: str
    lower: int
    upper: int
    parts: int

    @classmethod
    def parse(cls, text: str) -> tuple[str, "RangeSplit"]:
        """``table=column:lower:upper:parts``, such as ``membership=id:1:3000000:16``."""
        table, _, bounds = text.partition("=")
        column, lower, upper, parts = bounds.split(":")
        return table, cls(column, int(lower), int(upper), int(parts))


def jdbc_options(
    url: str, physical: str, properties: Mapping[str, str] | None = None, split: RangeSplit | None = None
) -> dict[str, str]:
    """The reader options for one table; ``properties`` override the defaults."""
    options = {
        "url": url,
        "dbtable": physical,
        "sessionInitStatement": "SET SESSION CHARACTERISTICS AS TRANSACTION READ ONLY",
        "preferTimestampNTZ": "true",
        "fetchsize": "10000",
        "queryTimeout": str(QUERY_SECONDS),
        # Read by the database driver.
        "loginTimeout": str(CONNECT_SECONDS),
        "connectTimeout": str(CONNECT_SECONDS),
        "socketTimeout": str(QUERY_SECONDS),
        **(properties or {}),
    }
    if split is not None:
        options |= {
            "partitionColumn": split.column,
            "lowerBound": str(split.lower),
            "upperBound": str(split.upper),
            "numPartitions": str(split.parts),
        }
    return options


def jdbc_tables(
    spark: SparkSession,
    url: str,
    properties: Mapping[str, str] | None = None,
    splits: Mapping[str, RangeSplit] | None = None,
    names: Mapping[str, str] | None = None,
    stored_as: Mapping[str, Mapping[str, str]] | None = None,
) -> Tables:
    """The tables of a scrape in a live database at ``url``.

    ``properties`` carries user, password and driver. ``splits`` maps logical
    table names to range splits. ``names`` maps logical to physical table names
    and defaults to the server's own; ``stored_as`` does so for columns.
    """
    names = names or SERVER_DATABASE_NAMES
    by_physical = {physical: split for name, split in (splits or {}).items() if (physical := names.get(name))}

    def read(physical: str) -> DataFrame:
        return spark.read.format("jdbc").options(**jdbc_options(url, physical, properties, by_physical.get(physical))).load()

    return Tables(read, names, SCRAPE_COLUMNS, stored_as)
