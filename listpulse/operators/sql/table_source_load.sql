SELECT 'mail_domain' AS table_name, count(*) AS n_rows FROM mail_domain
UNION ALL
SELECT 'mailinglist' AS table_name, count(*) AS n_rows FROM mailinglist
UNION ALL
SELECT 'membership' AS table_name, count(*) AS n_rows FROM membership
UNION ALL
SELECT 'address' AS table_name, count(*) AS n_rows FROM address
UNION ALL
SELECT 'mail_user' AS table_name, count(*) AS n_rows FROM mail_user
UNION ALL
SELECT 'list_request' AS table_name, count(*) AS n_rows FROM list_request
UNION ALL
SELECT 'bounceevent' AS table_name, count(*) AS n_rows FROM bounceevent
UNION ALL
SELECT 'ban' AS table_name, count(*) AS n_rows FROM ban
UNION ALL
SELECT 'headermatch' AS table_name, count(*) AS n_rows FROM headermatch
UNION ALL
SELECT 'pended' AS table_name, count(*) AS n_rows FROM pended
UNION ALL
SELECT 'workflowstate' AS table_name, count(*) AS n_rows FROM workflowstate
