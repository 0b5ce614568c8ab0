SELECT coalesce(ml.mail_host, 'None') AS domain, count(*) AS n_lists,
       CAST(coalesce(sum(m.n_members), 0) AS BIGINT) AS n_members,
       CAST(coalesce(sum(m.n_bouncing), 0) AS BIGINT) AS n_bouncing,
       CAST(coalesce(sum(r.n_held), 0) AS BIGINT) AS n_held
FROM mailinglist ml
LEFT JOIN (SELECT list_id, count(*) AS n_members, count(*) FILTER (WHERE bounce_score > 0) AS n_bouncing
           FROM membership WHERE role = 1 GROUP BY 1) m ON m.list_id = ml.list_id
LEFT JOIN (SELECT mailing_list_id, count(*) AS n_held FROM list_request WHERE request_type = 1 GROUP BY 1) r
       ON r.mailing_list_id = ml.id
GROUP BY 1
