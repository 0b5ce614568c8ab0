SELECT id, email, CASE WHEN email IS NULL THEN 'null' ELSE 'pattern' END AS reason
FROM address WHERE email IS NULL OR NOT regexp_matches(email, '(?s)@.+\.')
