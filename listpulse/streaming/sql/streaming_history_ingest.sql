SELECT snapshot_ts, metric, series, max(value) AS value FROM scrape_history GROUP BY ALL
