WITH ma AS (
  SELECT m.id AS membership_id, m.list_id, a.email
  FROM membership m JOIN address a ON m.address_id = a.id
  WHERE a.email IS NOT NULL),
lit AS (SELECT id AS ban_id, lower(email) AS folded, list_id FROM ban WHERE NOT starts_with(email, '^')),
rx AS (SELECT id AS ban_id, email AS pattern, list_id FROM ban WHERE starts_with(email, '^'))
SELECT ma.membership_id, lit.ban_id, ma.list_id, ma.email
FROM ma JOIN lit ON lower(ma.email) = lit.folded AND (lit.list_id IS NULL OR lit.list_id = ma.list_id)
UNION
SELECT ma.membership_id, rx.ban_id, ma.list_id, ma.email
FROM ma JOIN rx ON (rx.list_id IS NULL OR rx.list_id = ma.list_id) AND regexp_full_match(ma.email, rx.pattern, 'i')
