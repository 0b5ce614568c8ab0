WITH H AS (SELECT DISTINCT snapshot_ts, metric, series, value FROM scrape_history),
I AS (SELECT DISTINCT snapshot_ts FROM H WHERE metric = 'exporter_up' AND value = 1),
O AS (SELECT snapshot_ts, lag(snapshot_ts) OVER (ORDER BY snapshot_ts) AS prev FROM I),
P AS (SELECT DISTINCT snapshot_ts, metric, series FROM H)
SELECT O.snapshot_ts, P.metric, P.series, O.prev AS prev_snapshot_ts
FROM O JOIN P ON P.snapshot_ts = O.prev
WHERE NOT EXISTS (SELECT 1 FROM P P2 WHERE P2.snapshot_ts = O.snapshot_ts
                  AND P2.metric = P.metric AND P2.series = P.series)
