SELECT CAST(event_time AS DATE) AS day, CASE WHEN processed THEN 'true' ELSE 'false' END AS processed,
       count(*) AS n_events
FROM bounceevent GROUP BY 1, 2
