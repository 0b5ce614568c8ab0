SELECT d.id AS domain_id, d.mail_host, coalesce(c.n, 0) AS n_lists
FROM mail_domain d LEFT JOIN (SELECT mail_host, count(*) AS n FROM mailinglist GROUP BY 1) c
ON c.mail_host = d.mail_host
