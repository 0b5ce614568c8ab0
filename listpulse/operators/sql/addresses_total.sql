SELECT count(*) AS value FROM address
