WITH H AS (SELECT DISTINCT snapshot_ts, metric, series, value FROM scrape_history),
I AS (SELECT DISTINCT snapshot_ts FROM H WHERE metric = 'exporter_up' AND value = 1),
S AS (SELECT DISTINCT metric, series FROM H WHERE metric = 'pending_requests_total' AND contains(series, 'type="held_message"')),
V AS (SELECT snapshot_ts, metric, series, max(value) AS v FROM H WHERE metric = 'pending_requests_total' AND contains(series, 'type="held_message"') GROUP BY ALL),
G AS (SELECT I.snapshot_ts, S.metric, S.series, coalesce(V.v, 0.0) AS value
      FROM S CROSS JOIN I
      LEFT JOIN V ON V.snapshot_ts = I.snapshot_ts AND V.metric = S.metric AND V.series = S.series),
L AS (SELECT *, lag(value, 1) OVER w AS l1, lag(value, 2) OVER w AS l2
      FROM G WINDOW w AS (PARTITION BY metric, series ORDER BY snapshot_ts))
SELECT snapshot_ts, metric, series, value FROM L
WHERE l1 IS NOT NULL AND l2 IS NOT NULL AND value > l1 AND l1 > l2
