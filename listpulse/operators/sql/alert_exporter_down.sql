WITH H AS (SELECT DISTINCT snapshot_ts, metric, series, value FROM scrape_history)
SELECT snapshot_ts, metric, series, value FROM H WHERE metric = 'exporter_up' AND value = 0
