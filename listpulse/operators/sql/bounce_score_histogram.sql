SELECT bounce_score, count(*) AS n_rows FROM membership WHERE role = 1 GROUP BY 1
