SELECT snapshot_ts, metric, series, max(value) AS value, min(ingested_at) AS ingested_at
FROM scrape_history WHERE snapshot_ts >= TIMESTAMP '2026-11-01 00:00:00' GROUP BY ALL
