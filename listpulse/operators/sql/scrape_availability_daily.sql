WITH H AS (SELECT DISTINCT snapshot_ts, metric, series, value FROM scrape_history),
U AS (SELECT snapshot_ts, max(CASE WHEN value = 1 THEN 1 ELSE 0 END) AS up
      FROM H WHERE metric = 'exporter_up' GROUP BY 1)
SELECT CAST(snapshot_ts AS DATE) AS day, count(*) AS n_runs, CAST(sum(up) AS BIGINT) AS n_up,
       sum(up) / count(*) AS availability
FROM U GROUP BY 1
