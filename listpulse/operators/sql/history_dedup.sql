SELECT snapshot_ts, metric, series, max(value) AS value, min(ingested_at) AS ingested_at
FROM scrape_history GROUP BY ALL
