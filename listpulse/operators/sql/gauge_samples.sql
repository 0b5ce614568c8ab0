SELECT 'header_matches_total' AS metric,
       'header="' || replace(replace(replace(coalesce(CAST(header AS VARCHAR), 'None'), '\', '\\'), chr(10), '\n'), '"', '\"') || '"' AS series,
       CAST(count(*) AS DOUBLE) AS value
FROM headermatch GROUP BY coalesce(CAST(header AS VARCHAR), 'None')
