SELECT coalesce(CAST(mail_host AS VARCHAR), 'None') AS domain, count(*) AS value FROM mailinglist GROUP BY 1
