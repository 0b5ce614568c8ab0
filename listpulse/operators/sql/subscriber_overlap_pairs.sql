WITH Q AS (SELECT DISTINCT a.email, m.list_id FROM membership m JOIN address a ON m.address_id = a.id
      WHERE m.role = 1 AND a.verified_on IS NOT NULL AND regexp_matches(a.email, '(?s)@.+\.')
        AND m.list_id IS NOT NULL)
SELECT x.list_id AS list_a, y.list_id AS list_b, count(*) AS shared
FROM Q x JOIN Q y ON x.email = y.email AND x.list_id::BLOB < y.list_id::BLOB
GROUP BY 1, 2
