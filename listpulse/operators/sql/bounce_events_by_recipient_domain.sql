SELECT coalesce(CASE WHEN contains(email, '@') THEN lower(split_part(email, '@', -1)) END, 'None') AS domain,
       CASE WHEN processed THEN 'true' ELSE 'false' END AS processed,
       count(*) AS n_events
FROM bounceevent GROUP BY 1, 2
