WITH H AS (SELECT DISTINCT snapshot_ts, metric, series, value FROM scrape_history),
I AS (SELECT DISTINCT snapshot_ts FROM H WHERE metric = 'exporter_up' AND value = 1)
SELECT snapshot_ts, CAST(max(value) AS BIGINT) AS value
FROM H WHERE metric = 'acceptable_aliases_total' AND series = '' AND snapshot_ts IN (SELECT snapshot_ts FROM I)
GROUP BY 1
