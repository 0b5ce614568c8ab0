SELECT ml.id AS list_pk, ml.list_id, r.held, coalesce(mo.n, 0) AS moderators,
       CASE WHEN coalesce(mo.n, 0) = 0 THEN CAST(r.held AS DOUBLE) ELSE r.held / mo.n END AS load
FROM (SELECT DISTINCT id, list_id FROM mailinglist) ml
JOIN (SELECT mailing_list_id, count(*) AS held FROM list_request WHERE request_type = 1 GROUP BY 1) r
  ON r.mailing_list_id = ml.id
LEFT JOIN (SELECT list_id, count(DISTINCT address_id) AS n FROM membership WHERE role IN (2, 3) GROUP BY 1) mo
  ON mo.list_id = ml.list_id
