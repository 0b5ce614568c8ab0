SELECT coalesce(CAST(header AS VARCHAR), 'None') AS header, count(*) AS value FROM headermatch GROUP BY 1
