SELECT coalesce(CAST(ml.list_id AS VARCHAR), 'None') AS list_id,
       CASE r.request_type WHEN 1 THEN 'held_message' WHEN 2 THEN 'subscription'
                           WHEN 3 THEN 'unsubscription' ELSE coalesce(CAST(r.request_type AS VARCHAR), 'None') END AS type,
       count(*) AS value
FROM list_request r JOIN mailinglist ml ON r.mailing_list_id = ml.id
GROUP BY 1, 2
