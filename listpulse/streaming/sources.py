"""Streaming reads of server tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listpulse.sources.tables import conform_to_schema


def read_table_stream(
    spark: SparkSession, table: str, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the parquet files at ``path`` (a folder, a glob, or one stored table) as ``table``.

    The stored schema is taken from the files once, then checked against the
    declared schema, so a missing column fails the job instead of streaming NULLs.
    """
    stored = spark.read.parquet(path)
    name = path.rstrip("/").rpartition("/")[2]
    if [file.rpartition("/")[2] for file in stored.inputFiles()] == [name]:
        # A stream source is a folder or a glob: a single file becomes a glob that matches it alone.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(stored.schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return conform_to_schema(reader.parquet(path), table)
