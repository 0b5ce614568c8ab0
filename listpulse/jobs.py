"""Runnable jobs: each takes a session and the folder of exported tables.

Every job opens the tables it needs from ``<tables_dir>/<name>.parquet`` with
their declared schemas and returns its result as a DataFrame. Jobs that must
write (a scrape, a history, a cleaned table, a stream) write under the shared
work folder of ``spark.checkpoint.dir`` and return what they wrote, read back.

Defaults: ``EXPORT_AS_OF`` is the instant the exported tables were taken, used
wherever a job measures "now"; pass another instant to measure another one.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from listpulse.functions.timefns import ntz
from listpulse.operators import (
    alerts,
    backfill,
    bounces,
    change_points,
    counts,
    history,
    incidents,
    lists,
    overlap,
    quality,
    subscribers,
    timestamps,
    tokens,
)
from listpulse.plans import exposition, snapshot
from listpulse.plans.gauge import gauge
from listpulse.session import work_path
from listpulse.sinks import history_table
from listpulse.sources.schemas import SERVER_TABLES
from listpulse.sources.tables import Tables, parquet_tables, table_row_counts
from listpulse.streaming import bounce_counts
from listpulse.streaming.state_tables import run_to_completion

log = logging.getLogger("listpulse.jobs")

EXPORT_AS_OF = dt.datetime(2026, 12, 1, 0, 0, 0)
DEFAULT_PREFIX = ""


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    return parquet_tables(spark, tables_dir)


def _scraped_tables(spark: SparkSession, tables_dir: str) -> Tables:
    """The tables that every export holds; a scrape leaves out the families of missing ones."""
    return _tables(spark, tables_dir).only(SERVER_TABLES)


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.distinct_history(_tables(spark, tables_dir)["scrape_history"])


# --- source -------------------------------------------------------------------

def table_source_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read per server table, each read against its declared schema."""
    return table_row_counts(_tables(spark, tables_dir), SERVER_TABLES)


# --- measurement families -----------------------------------------------------

def domains_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.count_rows(_tables(spark, tables_dir)["mail_domain"])


def lists_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.lists_total(_tables(spark, tables_dir)["mailinglist"])


def members_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.members_total(_tables(spark, tables_dir)["membership"])


def users_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.count_rows(_tables(spark, tables_dir)["mail_user"])


def pending_requests_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return counts.pending_requests_total(t["list_request"], t["mailinglist"])


def bouncing_members_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.bouncing_members_total(_tables(spark, tables_dir)["membership"])


def bounce_events_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.bounce_events_total(_tables(spark, tables_dir)["bounceevent"])


def bans_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.bans_total(_tables(spark, tables_dir)["ban"])


def header_matches_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.header_matches_total(_tables(spark, tables_dir)["headermatch"])


def lists_emergency_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.lists_emergency_total(_tables(spark, tables_dir)["mailinglist"])


def addresses_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.addresses_total(_tables(spark, tables_dir)["address"])


def addresses_verified_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.addresses_verified_total(_tables(spark, tables_dir)["address"])


def pending_tokens_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.pending_tokens_total(_tables(spark, tables_dir)["pended"], EXPORT_AS_OF)


def pending_tokens_expired_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.pending_tokens_expired_total(_tables(spark, tables_dir)["pended"], EXPORT_AS_OF)


def workflow_states_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.workflow_states_total(_tables(spark, tables_dir)["workflowstate"])


def list_last_post_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timestamps.list_last_post_timestamp(_tables(spark, tables_dir)["mailinglist"])


def list_created_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timestamps.list_created_timestamp(_tables(spark, tables_dir)["mailinglist"])


def content_filters_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content-filter rules now, and what each earlier healthy scrape reported."""
    now = counts.count_rows(_tables(spark, tables_dir)["contentfilter"]).select(ntz(EXPORT_AS_OF).alias("snapshot_ts"), "value")
    earlier = history.healthy_family_values(_history(spark, tables_dir), "content_filters_total")
    return now.unionByName(earlier.where(F.col("snapshot_ts") != ntz(EXPORT_AS_OF)))


# What each healthy scrape reported.


def acceptable_aliases_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.healthy_family_values(_history(spark, tables_dir), "acceptable_aliases_total")


def messages_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.healthy_family_values(_history(spark, tables_dir), "messages_total")


def gauge_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header-rule counts turned into gauge samples with escaped series text."""
    counted = counts.header_matches_total(_tables(spark, tables_dir)["headermatch"])
    return gauge(counted, "header_matches_total", ["header"])


# --- snapshot, health and text --------------------------------------------------

def scrape_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A guarded scrape at the export instant, written as a table; its sample rows."""
    run = snapshot.run_scrape(spark, _tables(spark, tables_dir), EXPORT_AS_OF)
    return run.samples


def scrape_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scrape with its health family: exporter_up 1, or the finished families then 0."""
    run = snapshot.run_scrape(spark, _scraped_tables(spark, tables_dir), EXPORT_AS_OF)
    if not run.up:
        log.error("scrape reported down after %s: %s", run.failed_family, run.error)
    return run.samples


def metrics_text_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A one-shot dump: scrape, write the exposition text, return its TYPE and sample lines."""
    run = snapshot.run_scrape(spark, _scraped_tables(spark, tables_dir), EXPORT_AS_OF)
    exposition.write_exposition(run.rows, work_path(spark, "metrics-text"), DEFAULT_PREFIX)
    return exposition.rendered_lines(run.samples, DEFAULT_PREFIX)


def exposition_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the latest healthy stored scrape as exposition text; its TYPE and sample lines."""
    h = _history(spark, tables_dir)
    latest = history.healthy_instants(h).agg(F.max("snapshot_ts").alias("snapshot_ts"))
    stored = h.join(latest, "snapshot_ts", "left_semi")
    exposition.write_exposition(stored, work_path(spark, "stored-scrape-text"), DEFAULT_PREFIX)
    return exposition.rendered_lines(stored, DEFAULT_PREFIX)


# --- history -------------------------------------------------------------------------

def history_dense_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.metric_grid(_history(spark, tables_dir))


def history_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collapse repeated history rows and store the result as a history table; read it back."""
    return history_table.read_history(spark, _deduplicated_history(spark, tables_dir))


def history_retention(spark: SparkSession, tables_dir: str, retention_days: int = 30) -> DataFrame:
    """Rewrite the de-duplicated history table without the instants older than the retention period."""
    path = _deduplicated_history(spark, tables_dir)
    history_table.rewrite_history(spark, path, history.history_retention_cut(EXPORT_AS_OF, retention_days))
    return history_table.read_history(spark, path)


def _deduplicated_history(spark: SparkSession, tables_dir: str) -> str:
    path = work_path(spark, "history-dedup")
    history_table.append_snapshot(history.history_dedup(_tables(spark, tables_dir)["scrape_history"]), path)
    return path


def history_backfill(
    spark: SparkSession,
    tables_dir: str,
    first_month: dt.date = dt.date(2012, 1, 1),
    last_month: dt.date = dt.date(2026, 9, 1),
) -> DataFrame:
    """Lists, users and addresses at each month's start, added to a snapshot history; read back."""
    path = work_path(spark, "history-backfill")
    earlier = backfill.backfilled_history(_tables(spark, tables_dir), backfill.month_starts(first_month, last_month))
    history_table.add_new_instants(earlier, path)
    return history_table.read_history(spark, path)


def history_downsample_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.history_downsample_daily(_history(spark, tables_dir))


def history_rate_of_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.history_rate_of_change(_history(spark, tables_dir))


def series_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lasting levels of every measured series."""
    return change_points.series_levels(_history(spark, tables_dir))


def history_series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.history_series_gaps(_history(spark, tables_dir))


def failed_scrape_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.failed_scrape_intervals(_history(spark, tables_dir))


def scrape_availability_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.scrape_availability_daily(_history(spark, tables_dir))


def snapshot_series_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.snapshot_series_cardinality(_history(spark, tables_dir))


# --- alerts --------------------------------------------------------------------------

def alert_exporter_down(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.exporter_down(_history(spark, tables_dir))


def alert_lists_emergency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.lists_in_emergency(_history(spark, tables_dir))


def alert_held_requests_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.held_requests_growth(_history(spark, tables_dir))


def alert_expired_tokens_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.expired_tokens_growth(_history(spark, tables_dir))


def alert_workflow_states_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.workflow_states_growth(_history(spark, tables_dir))


def alert_bounce_spike(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.bounce_spike(_history(spark, tables_dir))


def alert_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The firings of all alerts as incidents with start, end and peak."""
    return incidents.alert_incidents(_history(spark, tables_dir))


def bounce_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.bounce_anomaly_scores(_history(spark, tables_dir))


# --- list and host reports -----------------------------------------------------------

def list_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return lists.list_activity_profile(t["mailinglist"], t["membership"], t["list_request"], t["bounceevent"], t["ban"])


def domain_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return lists.domain_rollup(t["mailinglist"], t["membership"], t["list_request"])


def lists_per_domain_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return lists.lists_per_domain_full(t["mail_domain"], t["mailinglist"])


def dormant_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lists.dormant_lists(_tables(spark, tables_dir)["mailinglist"], EXPORT_AS_OF)


def lists_without_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return lists.lists_without_owner(t["mailinglist"], t["membership"])


def moderation_load_per_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return lists.moderation_load_per_list(t["mailinglist"], t["list_request"], t["membership"])


def top_lists_by_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lists.top_lists_by_members(_tables(spark, tables_dir)["membership"])


def top_bouncing_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lists.top_bouncing_lists(_tables(spark, tables_dir)["membership"])


# --- bounces -------------------------------------------------------------------------

def bounce_score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bounces.bounce_score_histogram(_tables(spark, tables_dir)["membership"])


def bounce_events_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bounces.bounce_events_daily(_tables(spark, tables_dir)["bounceevent"])


def unprocessed_bounce_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bounces.unprocessed_bounce_backlog(_tables(spark, tables_dir)["bounceevent"])


def bounce_reporting_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return bounces.bounce_reporting_delay(t["bounceevent"], t["scrape_history"])


def banned_members_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return bounces.banned_members_present(t["membership"], t["address"], t["ban"])


# --- subscribers ---------------------------------------------------------------------

def list_exclusion_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return subscribers.list_exclusion_impact(t["membership"], t["address"])


def subscriber_overlap_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared verified subscribers of every pair of lists that shares any."""
    t = _tables(spark, tables_dir)
    return overlap.list_overlap_pairs(t["membership"], t["address"])


def list_overlap_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of lists linked by at least 25 shared verified subscribers."""
    t = _tables(spark, tables_dir)
    return overlap.list_overlap_components(t["membership"], t["address"])


def approx_subscribers_per_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return subscribers.approx_subscribers_per_list(t["membership"], t["address"])


# --- tokens --------------------------------------------------------------------------

def expired_tokens_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokens.expired_tokens_by_age(_tables(spark, tables_dir)["pended"], EXPORT_AS_OF)


def pending_tokens_backfill(
    spark: SparkSession,
    tables_dir: str,
    first_day: dt.date = dt.date(2026, 11, 1),
    last_day: dt.date = dt.date(2026, 12, 31),
) -> DataFrame:
    return tokens.pending_tokens_backfill(spark, _tables(spark, tables_dir)["pended"], first_day, last_day)


# --- data quality --------------------------------------------------------------------

def orphan_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return quality.orphan_requests(t["list_request"], t["mailinglist"])


def orphan_memberships(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return quality.orphan_memberships(t["membership"], t["address"])


def duplicate_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_emails(_tables(spark, tables_dir)["address"])


def email_case_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.email_case_collisions(_tables(spark, tables_dir)["address"])


def malformed_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.malformed_emails(_tables(spark, tables_dir)["address"])


def unknown_enum_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return quality.unknown_enum_codes(t["membership"], t["list_request"])


def duplicate_membership_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_membership_rows(_tables(spark, tables_dir)["membership"])


def users_without_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return quality.users_without_addresses(t["mail_user"], t["address"])


def header_rule_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.header_rule_variants(_tables(spark, tables_dir)["headermatch"])


def membership_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the membership table with repeated identical rows stored once; read it back."""
    membership = _tables(spark, tables_dir)["membership"]
    path = work_path(spark, "membership-dedup")
    seen, kept = Observation(), Observation()
    n_rows = F.count(F.lit(1)).alias("n")
    quality.membership_dedup(membership.observe(seen, n_rows)).observe(kept, n_rows).write.mode("errorifexists").parquet(path)
    log.info("membership dedup wrote %d of %d rows to %s", kept.get["n"], seen.get["n"], path)
    return spark.read.parquet(path)


# --- streams ---------------------------------------------------------------------------

def streaming_bounce_events_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the bounce events into per-list counts; the result table once drained."""
    root = work_path(spark, "bounce-events-stream")
    query = bounce_counts.start_bounce_events_total(
        spark, f"{tables_dir.rstrip('/')}/bounceevent.parquet", f"{root}/out", f"{root}/checkpoint"
    )
    run_to_completion(query)
    return bounce_counts.read_bounce_events_total(spark, f"{root}/out")


def streaming_bounce_events_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the bounce events into per-list hourly counts; the result table once drained."""
    root = work_path(spark, "bounce-hourly-stream")
    query = bounce_counts.start_bounce_events_hourly(
        spark, f"{tables_dir.rstrip('/')}/bounceevent.parquet", f"{root}/out", f"{root}/checkpoint"
    )
    run_to_completion(query)
    return bounce_counts.read_bounce_events_hourly(spark, f"{root}/out")


# --- further reports -------------------------------------------------------------------

def bounce_events_by_recipient_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bounces.bounce_events_by_recipient_domain(_tables(spark, tables_dir)["bounceevent"])


def subscriber_list_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return subscribers.subscriber_list_counts(t["membership"], t["address"])


def unverified_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return subscribers.unverified_members(t["membership"], t["address"])
