"""Read-only access to the list server's tables.

``Tables`` is a lazy mapping from logical table name to a validated DataFrame.
A table is opened the first time it is asked for, so a scrape that fails on a
missing table fails at the family that needs it, not before. Each opened table
is checked against its declared schema and reduced to the declared columns, so
column pruning and predicate pushdown reach the scan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listpulse.sources.schemas import EXPORT_NAMES, TABLE_SCHEMAS


class TableLoadError(RuntimeError):
    """A table is missing, lacks a declared column, or has an unreadable type."""

    def __init__(self, table: str, reason: str, absent: bool = False):
        super().__init__(f"table {table!r}: {reason}")
        self.table = table
        self.reason = reason
        self.absent = absent


# Stored type -> declared types it may be read as without loss.
_WIDENINGS: dict[type, tuple[type, ...]] = {
    T.ByteType: (T.ShortType, T.IntegerType, T.LongType),
    T.ShortType: (T.IntegerType, T.LongType),
    T.IntegerType: (T.LongType,),
    T.FloatType: (T.DoubleType,),
    T.TimestampType: (T.TimestampNTZType,),
}


def _conform(table: str, stored: T.StructField, declared: T.StructField, session_tz: str) -> Column:
    col = F.col(f"`{stored.name}`")
    if stored.dataType == declared.dataType:
        return col.alias(declared.name)
    if isinstance(declared.dataType, _WIDENINGS.get(type(stored.dataType), ())):
        if isinstance(stored.dataType, T.TimestampType):
            # An instant with a zone: express it as UTC wall-clock time.
            return F.convert_timezone(
                F.lit(session_tz), F.lit("UTC"), col.cast("timestamp_ntz")
            ).alias(declared.name)
        return col.cast(declared.dataType).alias(declared.name)
    raise TableLoadError(
        table,
        f"column {declared.name!r} is stored as {stored.dataType.simpleString()}, "
        f"declared {declared.dataType.simpleString()}",
    )


def conform_to_schema(df: DataFrame, table: str, schema: T.StructType | None = None) -> DataFrame:
    """Check ``df`` against the declared schema of ``table`` and keep only its columns."""
    schema = TABLE_SCHEMAS[table] if schema is None else schema
    stored = {f.name: f for f in df.schema.fields}
    stored_folded = {f.name.lower(): f for f in df.schema.fields}
    session_tz = df.sparkSession.conf.get("spark.sql.session.timeZone") or "UTC"
    cols = []
    for field in schema.fields:
        found = stored.get(field.name) or stored_folded.get(field.name.lower())
        if found is None:
            raise TableLoadError(table, f"declared column {field.name!r} is missing")
        cols.append(_conform(table, found, field, session_tz))
    return df.select(*cols)


Reader = Callable[[str], DataFrame]


def nothing_there(err: Exception) -> bool:
    """Whether a read failed because its path does not exist, not for any other reason."""
    return isinstance(err, AnalysisException) and err.getCondition() == "PATH_NOT_FOUND"


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, None if nothing is there; other failures are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if nothing_there(err):
            return None
        raise


class Tables(Mapping[str, DataFrame]):
    """Lazily opened, schema-checked tables of one list server.

    ``reader`` opens one physical table by its physical name; ``names`` maps the
    logical names that may be opened to physical names. ``columns`` limits what
    a table must have, by logical name, to what the job at hand reads;
    ``stored_as`` gives, by table, the stored names of columns that differ.
    """

    def __init__(
        self,
        reader: Reader,
        names: Mapping[str, str] | None = None,
        columns: Mapping[str, Iterable[str]] | None = None,
        stored_as: Mapping[str, Mapping[str, str]] | None = None,
    ):
        self._reader = reader
        self._columns = dict(columns or {})
        self._stored_as = dict(stored_as or {})
        self._names = dict(EXPORT_NAMES if names is None else names)
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            if table not in self._names:
                raise TableLoadError(table, "not configured", absent=True)
            try:
                raw = self._reader(self._names[table])
            except TableLoadError:
                raise
            except Exception as err:
                raise TableLoadError(table, f"cannot be read: {err}", absent=nothing_there(err)) from err
            raw = raw.withColumnsRenamed({stored: name for name, stored in self._stored_as.get(table, {}).items()})
            self._opened[table] = conform_to_schema(raw, table, self._schema(table))
        return self._opened[table]

    def _schema(self, table: str) -> T.StructType:
        declared = TABLE_SCHEMAS[table]
        wanted = set(self._columns.get(table, declared.names))
        return T.StructType([field for field in declared.fields if field.name in wanted])

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)

    def available(self, table: str) -> bool:
        """Whether ``table`` exists; one that exists but cannot be read raises its error."""
        try:
            self[table]
        except TableLoadError as err:
            if err.absent:
                return False
            raise
        return True

    def only(self, tables: Iterable[str]) -> "Tables":
        """The same store restricted to ``tables``; others count as missing."""
        keep = set(tables)
        names = {k: v for k, v in self._names.items() if k in keep}
        return Tables(self._reader, names, self._columns, self._stored_as)


def parquet_tables(
    spark: SparkSession, root: str, names: Mapping[str, str] | None = None
) -> Tables:
    """Tables stored as ``<root>/<physical name>.parquet`` (a file or a folder of parts)."""
    base = root.rstrip("/")

    def read(physical: str) -> DataFrame:
        return spark.read.parquet(f"{base}/{physical}.parquet")

    return Tables(read, names)


def frame_tables(frames: Mapping[str, DataFrame], columns: Mapping[str, Iterable[str]] | None = None) -> Tables:
    """Tables given directly as DataFrames, for instance rows built in memory."""
    frames = dict(frames)
    return Tables(lambda name: frames[name], {name: name for name in frames}, columns)


def table_row_counts(tables: Tables, names: Iterable[str]) -> DataFrame:
    """``(table_name, n_rows)`` for each named table, every stored row counted.

    Opening a table validates it, so a missing table or column fails here with
    an error naming it, before any job runs.
    """
    parts = [
        tables[name].agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows"
        )
        for name in names
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
