WITH H AS (SELECT DISTINCT snapshot_ts, metric, series, value FROM scrape_history),
I AS (SELECT DISTINCT snapshot_ts FROM H WHERE metric = 'exporter_up' AND value = 1)
SELECT TIMESTAMP '2026-12-01 00:00:00' AS snapshot_ts, count(*) AS value FROM contentfilter
UNION ALL
SELECT snapshot_ts, CAST(max(value) AS BIGINT) AS value
FROM H WHERE metric = 'content_filters_total' AND series = '' AND snapshot_ts <> TIMESTAMP '2026-12-01 00:00:00' AND snapshot_ts IN (SELECT snapshot_ts FROM I)
GROUP BY 1
