SELECT DISTINCT id, display_name FROM mail_user u
WHERE NOT EXISTS (SELECT 1 FROM address a WHERE a.user_id = u.id)
