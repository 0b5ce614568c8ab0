WITH H AS (SELECT DISTINCT snapshot_ts, metric, series, value FROM scrape_history),
I AS (SELECT DISTINCT snapshot_ts FROM H WHERE metric = 'exporter_up' AND value = 1),
R AS (SELECT * FROM H WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM I))
SELECT metric, 'sample' AS kind,
       metric || CASE WHEN series = '' THEN '' ELSE '{' || series || '}' END || ' ' ||
       CASE WHEN isnan(value) THEN 'NaN'
            WHEN value = 'infinity'::DOUBLE THEN '+Inf'
            WHEN value = '-infinity'::DOUBLE THEN '-Inf'
            WHEN value = 0 THEN '0'
            WHEN value = round(value) THEN printf('%.0f', value)
            ELSE CAST(CAST(value AS DECIMAL(38, 6)) AS VARCHAR) END AS line
FROM R
UNION ALL
SELECT DISTINCT metric, 'type' AS kind, '# TYPE ' || metric || ' gauge' AS line FROM R
