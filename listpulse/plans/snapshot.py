"""One scrape: every family at one instant, united in one long snapshot table.

``build_snapshot`` is a lazy plan: a ``unionByName`` over the catalog, with
shared aggregates built once. ``run_scrape`` is the guarded run. It
materialises the whole plan in one job inside ``try``. If that fails, it logs
the error, evaluates the families one at a time in catalog order, keeps those
before the first failure and reports ``exporter_up`` 0; on success it reports
``exporter_up`` 1 and the run's wall time as ``scrape_duration_seconds``.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listpulse.functions.timefns import ntz, to_datetime
from listpulse.operators.filters import FilterSet, as_filter_set
from listpulse.plans.catalog import FAMILIES, SHARED_SCANS, Family, ScrapeContext
from listpulse.plans.gauge import gauge
from listpulse.session import work_path
from listpulse.sources.tables import Tables

log = logging.getLogger("listpulse.scrape")

SNAPSHOT_COLUMNS = ("snapshot_ts", "metric", "series", "value")


def family_samples(fam: Family, ctx: ScrapeContext) -> DataFrame:
    """``(metric, series, value)`` samples of one family."""
    return gauge(fam.compute(ctx), fam.name, list(fam.labels))


def _health_row(spark: SparkSession, metric: str, value: float) -> DataFrame:
    return spark.range(1).select(
        F.lit(metric).alias("metric"), F.lit("").alias("series"), F.lit(float(value)).alias("value")
    )


def _stamp(samples: DataFrame, as_of: dt.datetime) -> DataFrame:
    return samples.select(ntz(as_of).alias("snapshot_ts"), "metric", "series", "value")


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def present_families(ctx: ScrapeContext) -> list[Family]:
    out = []
    for fam in FAMILIES:
        if fam.name == "filtered_members_total":
            if ctx.filters:
                out.append(fam)
        elif fam.optional_table is None or ctx.tables.available(fam.optional_table):
            out.append(fam)
    return out


def build_snapshot(
    spark: SparkSession,
    tables: Tables,
    as_of: dt.datetime | str,
    filters: FilterSet | Mapping[str, Sequence[str]] | str | None = None,
) -> DataFrame:
    """The snapshot plan: every present family plus ``exporter_up`` 1, stamped with ``as_of``.

    The filter configuration is validated before any table is touched.
    """
    filters = as_filter_set(spark, filters)
    ctx = ScrapeContext(spark, tables, to_datetime(as_of), filters)
    present = {f.name for f in present_families(ctx)}
    shared = {name: (names, fn) for names, fn in SHARED_SCANS for name in names}
    parts, done = [], set()
    for fam in FAMILIES:
        if fam.name not in present or fam.name in done:
            continue
        if fam.name in shared:
            names, fn = shared[fam.name]
            parts.append(fn(ctx))
            done.update(names)
        else:
            parts.append(family_samples(fam, ctx))
            done.add(fam.name)
    parts.append(_health_row(spark, "exporter_up", 1))
    return _stamp(_union(parts), ctx.as_of)


@dataclass
class ScrapeRun:
    """Outcome of a guarded scrape.

    ``samples`` holds the finished families and ``exporter_up``; ``rows`` adds
    ``scrape_duration_seconds`` on success. Both read a materialised copy.
    """

    samples: DataFrame
    up: bool
    duration_seconds: float | None
    failed_family: str | None
    error: BaseException | None
    rows: DataFrame


def _materialise(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def run_scrape(
    spark: SparkSession,
    tables: Tables,
    as_of: dt.datetime | str,
    filters: FilterSet | Mapping[str, Sequence[str]] | str | None = None,
    out_path: str | None = None,
) -> ScrapeRun:
    """Run one guarded scrape and write it to ``out_path`` (or a fresh shared work folder).

    The whole snapshot is written in one job to ``<out>/snapshot``; on success
    the duration row is appended to it. The filter configuration is validated
    first, outside the guard, so a bad configuration stops the run instead of
    reporting the server as down.
    """
    filters = as_filter_set(spark, filters)
    as_of = to_datetime(as_of)
    base = (out_path or work_path(spark, "scrape")).rstrip("/")
    start = time.monotonic()
    try:
        build_snapshot(spark, tables, as_of, filters).write.mode("errorifexists").parquet(f"{base}/snapshot")
        table, failed, error = f"{base}/snapshot", None, None
    except Exception as err:
        log.exception("scrape failed; evaluating families one at a time")
        families, failed, error = _families_until_failure(spark, tables, as_of, filters, base)
        if failed is not None:
            families = families.unionByName(_stamp(_health_row(spark, "exporter_up", 0), as_of))
        table = f"{base}/partial"
        families.write.mode("errorifexists").parquet(table)
    up = failed is None
    duration = time.monotonic() - start if up else None
    if duration is not None:
        _stamp(_health_row(spark, "scrape_duration_seconds", duration), as_of).write.mode("append").parquet(table)
        log.info("scrape of %s completed in %.3fs", as_of, duration)
    rows = spark.read.parquet(table)
    samples = rows.where(F.col("metric") != "scrape_duration_seconds") if up else rows
    return ScrapeRun(samples, up, duration, failed, error, rows)


def _families_until_failure(
    spark: SparkSession, tables: Tables, as_of: dt.datetime, filters: FilterSet, out_path: str
) -> tuple[DataFrame, str | None, BaseException | None]:
    ctx = ScrapeContext(spark, tables, as_of, filters)
    done: list[DataFrame] = []
    for i, fam in enumerate(FAMILIES):
        try:
            if fam.name == "filtered_members_total" and not ctx.filters:
                continue
            if fam.optional_table is not None and not ctx.tables.available(fam.optional_table):
                continue
            done.append(_materialise(_stamp(family_samples(fam, ctx), as_of), f"{out_path}/family={i:02d}"))
        except Exception as err:
            log.error("family %s failed: %s", fam.name, err)
            return _union(done) if done else _empty_snapshot(spark), fam.name, err
    up = _stamp(_health_row(spark, "exporter_up", 1), as_of)
    return _union([*done, up]), None, None


def _empty_snapshot(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "snapshot_ts timestamp_ntz, metric string, series string, value double")
