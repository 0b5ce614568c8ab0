WITH H AS (SELECT DISTINCT snapshot_ts, metric, series, value FROM scrape_history),
I AS (SELECT DISTINCT snapshot_ts FROM H WHERE metric = 'exporter_up' AND value = 1),
D AS (SELECT CAST(snapshot_ts AS DATE) AS day, snapshot_ts, metric, series, value
      FROM H WHERE snapshot_ts IN (SELECT snapshot_ts FROM I)),
A AS (SELECT day, metric, series, min(value) AS min_value, max(value) AS max_value,
             max(snapshot_ts) AS last_ts, count(DISTINCT snapshot_ts) AS n_points
      FROM D GROUP BY ALL),
L AS (SELECT day, metric, series, snapshot_ts, max(value) AS last_value FROM D GROUP BY ALL)
SELECT A.day, A.metric, A.series, A.min_value, A.max_value, L.last_value, A.n_points
FROM A JOIN L ON L.day = A.day AND L.metric = A.metric AND L.series = A.series AND L.snapshot_ts = A.last_ts
