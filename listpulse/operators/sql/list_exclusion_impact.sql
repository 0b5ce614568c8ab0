WITH Q AS (SELECT a.email, m.list_id FROM membership m JOIN address a ON m.address_id = a.id
      WHERE m.role = 1 AND a.verified_on IS NOT NULL AND regexp_matches(a.email, '(?s)@.+\.')),
P AS (SELECT DISTINCT email, list_id FROM Q),
E AS (SELECT email, count(*) AS n FROM P GROUP BY 1)
SELECT p.list_id, count(*) AS n_subscribers, count(*) FILTER (WHERE e.n = 1) AS n_exclusive
FROM P p JOIN E e ON e.email = p.email WHERE p.list_id IS NOT NULL GROUP BY 1
