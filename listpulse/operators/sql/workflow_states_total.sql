SELECT coalesce(CAST(step AS VARCHAR), 'None') AS step, count(*) AS value FROM workflowstate GROUP BY 1
