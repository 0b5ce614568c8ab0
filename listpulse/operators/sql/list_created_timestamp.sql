SELECT coalesce(CAST(list_id AS VARCHAR), 'None') AS list_id, coalesce(epoch_us(created_at) / 1e6, 0.0) AS value FROM mailinglist
