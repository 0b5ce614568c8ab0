"""Incidents: runs of firing scrapes of one alert and series.

Each alert has its own evaluated instants. Two firings belong to one incident if
the alert was not evaluated in between, so a failed scrape splits no incident of
an alert that only looks at healthy ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listpulse.operators import alerts
from listpulse.operators.history import healthy_instants

# Alerts on single values are evaluated wherever their metric has a row, the others at healthy instants.
EVERY_SCRAPE_OF = {"alert_exporter_down": "exporter_up", "alert_lists_emergency": "lists_emergency_total"}

ALERTS = {
    "alert_exporter_down": alerts.exporter_down,
    "alert_lists_emergency": alerts.lists_in_emergency,
    "alert_held_requests_growth": alerts.held_requests_growth,
    "alert_expired_tokens_growth": alerts.expired_tokens_growth,
    "alert_workflow_states_growth": alerts.workflow_states_growth,
    "alert_bounce_spike": alerts.bounce_spike,
}


def evaluated_instants(h: DataFrame) -> DataFrame:
    """``(evaluated_with, snapshot_ts, n, n_last)``: the numbered instants of each set of evaluated instants.

    ``evaluated_with`` is the metric whose rows decide, or ``healthy``.
    """
    rows = h.where(F.col("metric").isin(list(EVERY_SCRAPE_OF.values()))).select(F.col("metric").alias("evaluated_with"), "snapshot_ts")
    healthy = healthy_instants(h).select(F.lit("healthy").alias("evaluated_with"), "snapshot_ts")
    # One row per scrape in each set, whatever the size of the data.
    in_set = Window.partitionBy("evaluated_with")
    return rows.distinct().unionByName(healthy).select(
        "*", F.row_number().over(in_set.orderBy("snapshot_ts")).alias("n"), F.count(F.lit(1)).over(in_set).alias("n_last")
    )


def incidents(firing: DataFrame, evaluated: DataFrame) -> DataFrame:
    """Join ``firing`` rows ``(alert, evaluated_with, snapshot_ts, metric, series, value)`` to incidents."""
    by_instant = firing.groupBy("alert", "evaluated_with", "snapshot_ts", "metric", "series").agg(F.max("value").alias("value"))
    numbered = by_instant.join(evaluated, ["evaluated_with", "snapshot_ts"])
    # Numbers without a gap keep their distance to the count of firings.
    run = F.col("n") - F.row_number().over(Window.partitionBy("alert", "metric", "series").orderBy("n"))
    return (
        numbered.withColumn("run", run)
        .groupBy("alert", "metric", "series", "run")
        .agg(
            F.min("snapshot_ts").alias("start_ts"),
            F.max("snapshot_ts").alias("end_ts"),
            F.count(F.lit(1)).alias("n_firing"),
            F.max("value").alias("peak"),
            (F.max("n") == F.max("n_last")).alias("ongoing"),
        )
        .drop("run")
    )


def alert_incidents(h: DataFrame) -> DataFrame:
    """``(alert, metric, series, start_ts, end_ts, n_firing, peak, ongoing)`` of all alerts over the history.

    An incident is ``ongoing`` while the alert was not evaluated after its last firing.
    """
    firing = [
        alert(h).select(F.lit(name).alias("alert"), F.lit(EVERY_SCRAPE_OF.get(name, "healthy")).alias("evaluated_with"), "*")
        for name, alert in ALERTS.items()
    ]
    return incidents(reduce(DataFrame.unionByName, firing), evaluated_instants(h))
