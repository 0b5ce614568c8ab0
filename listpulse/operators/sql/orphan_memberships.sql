SELECT DISTINCT id, list_id, address_id FROM membership m
WHERE address_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM address a WHERE a.id = m.address_id)
