WITH H AS (SELECT DISTINCT snapshot_ts, metric, series, value FROM scrape_history),
U AS (SELECT snapshot_ts, max(CASE WHEN value = 1 THEN 1 ELSE 0 END) AS up
      FROM H WHERE metric = 'exporter_up' GROUP BY 1),
R AS (SELECT *, sum(up) OVER (ORDER BY snapshot_ts ROWS UNBOUNDED PRECEDING) AS grp FROM U)
SELECT min(snapshot_ts) AS start_ts, max(snapshot_ts) AS end_ts, count(*) AS n_failed
FROM R WHERE up = 0 GROUP BY grp
