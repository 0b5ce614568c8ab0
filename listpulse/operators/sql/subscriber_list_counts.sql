WITH Q AS (SELECT DISTINCT a.email, m.list_id FROM membership m JOIN address a ON m.address_id = a.id
           WHERE m.role = 1 AND a.verified_on IS NOT NULL AND regexp_matches(a.email, '(?s)@.+\.')
             AND m.list_id IS NOT NULL),
E AS (SELECT email, count(*) AS n_lists FROM Q GROUP BY 1)
SELECT n_lists, count(*) AS n_subscribers FROM E GROUP BY 1
