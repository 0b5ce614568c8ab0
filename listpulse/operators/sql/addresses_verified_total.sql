SELECT count(verified_on) AS value FROM address
