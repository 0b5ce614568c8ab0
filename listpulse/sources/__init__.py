"""Sources: declared schemas and lazy, validated access to the server's tables."""

from listpulse.sources.jdbc import RangeSplit, jdbc_tables
from listpulse.sources.schemas import (
    EXPORT_NAMES,
    OPTIONAL_COUNTED_TABLES,
    SERVER_DATABASE_NAMES,
    SERVER_TABLES,
    TABLE_SCHEMAS,
)
from listpulse.sources.tables import (
    TableLoadError,
    Tables,
    conform_to_schema,
    frame_tables,
    parquet_tables,
    table_row_counts,
)

__all__ = [
    "EXPORT_NAMES",
    "OPTIONAL_COUNTED_TABLES",
    "SERVER_DATABASE_NAMES",
    "SERVER_TABLES",
    "TABLE_SCHEMAS",
    "RangeSplit",
    "TableLoadError",
    "Tables",
    "conform_to_schema",
    "frame_tables",
    "jdbc_tables",
    "parquet_tables",
    "table_row_counts",
]
