SELECT count(*) AS value FROM mail_domain
