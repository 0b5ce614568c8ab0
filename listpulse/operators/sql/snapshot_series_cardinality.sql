WITH H AS (SELECT DISTINCT snapshot_ts, metric, series, value FROM scrape_history)
SELECT snapshot_ts, metric, count(DISTINCT series) AS n_series FROM H GROUP BY ALL
