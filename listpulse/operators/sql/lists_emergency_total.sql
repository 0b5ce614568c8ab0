SELECT count(*) FILTER (WHERE emergency) AS value FROM mailinglist
