WITH H AS (SELECT DISTINCT snapshot_ts, metric, series, value FROM scrape_history),
I AS (SELECT DISTINCT snapshot_ts FROM H WHERE metric = 'exporter_up' AND value = 1),
S AS (SELECT DISTINCT metric, series FROM H WHERE metric = 'bouncing_members_total'),
V AS (SELECT snapshot_ts, metric, series, max(value) AS v FROM H WHERE metric = 'bouncing_members_total' GROUP BY ALL),
G AS (SELECT I.snapshot_ts, S.metric, S.series, coalesce(V.v, 0.0) AS value
      FROM S CROSS JOIN I
      LEFT JOIN V ON V.snapshot_ts = I.snapshot_ts AND V.metric = S.metric AND V.series = S.series),
L AS (SELECT *, count(value) OVER w AS n_prev, sum(value) OVER w AS sum_prev
      FROM G WINDOW w AS (PARTITION BY metric, series ORDER BY snapshot_ts
                          ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING))
SELECT snapshot_ts, metric, series, value FROM L
WHERE n_prev = 5 AND value > 2.0 * (sum_prev / 5.0)
