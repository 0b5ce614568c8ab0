SELECT lower(regexp_replace(header, '^\s+|\s+$', '', 'g')) AS normalized,
       count(DISTINCT header) AS n_spellings, count(*) AS n_rules
FROM headermatch WHERE header IS NOT NULL GROUP BY 1 HAVING count(DISTINCT header) >= 2
