SELECT count(*) AS value FROM mail_user
