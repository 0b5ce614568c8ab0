WITH RECURSIVE Q AS (SELECT DISTINCT a.email, m.list_id FROM membership m JOIN address a ON m.address_id = a.id
      WHERE m.role = 1 AND a.verified_on IS NOT NULL AND regexp_matches(a.email, '(?s)@.+\.')
        AND m.list_id IS NOT NULL),
L AS (SELECT DISTINCT list_id FROM Q),
P AS (SELECT x.list_id AS a, y.list_id AS b FROM Q x JOIN Q y ON x.email = y.email AND x.list_id <> y.list_id
      GROUP BY 1, 2 HAVING count(*) >= 25),
R(src, dst) AS (SELECT list_id, list_id FROM L UNION SELECT r.src, p.b FROM R r JOIN P p ON r.dst = p.a),
C AS (SELECT src AS list_id, min(dst::BLOB) AS component_blob FROM R GROUP BY 1),
N AS (SELECT list_id, decode(component_blob) AS component FROM C)
SELECT list_id, component, count(*) OVER (PARTITION BY component) AS size FROM N
