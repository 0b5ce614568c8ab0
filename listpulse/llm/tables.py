"""Reading corpus tables, and tables written between the steps of one job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listpulse.session import work_path

# While a table is written: free its shuffle files at the end, and hand texts to Python in small batches.
WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under the shared work folder and read it back.

    Cuts the lineage: a lost executor costs no recomputation of what came
    before, and later steps that read the table twice compute it once. The
    shuffle files behind the table are freed as soon as it is written.
    """
    spark = df.sparkSession
    path = work_path(spark, purpose)
    before = {key: spark.conf.get(key) for key in WRITE_CONF}
    try:
        for key, value in WRITE_CONF.items():
            spark.conf.set(key, value)
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)


def whole_text(column: str = "text") -> Column:
    """The text of a document; a null text counts as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))
