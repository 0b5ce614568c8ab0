WITH U AS (SELECT snapshot_ts AS t, max(value = 1) AS up FROM scrape_history WHERE metric = 'exporter_up' GROUP BY 1),
B AS (SELECT DISTINCT ON (id) id, list_id, event_time FROM bounceevent),
S AS (SELECT B.*, (SELECT min(t) FROM U WHERE up AND t >= event_time) AS seen FROM B)
SELECT id AS event_id, list_id, event_time, seen AS seen_ts, (epoch_us(seen) - epoch_us(event_time)) / 1e6 AS delay_seconds,
       (SELECT count(*) FROM U WHERE NOT up AND t >= event_time AND (seen IS NULL OR t < seen)) AS missed_scrapes
FROM S
