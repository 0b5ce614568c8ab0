SELECT ml.id AS list_pk, ml.list_id,
       coalesce(m.members, 0) AS members, coalesce(m.owners, 0) AS owners,
       coalesce(m.moderators, 0) AS moderators, coalesce(m.nonmembers, 0) AS nonmembers,
       coalesce(m.bouncing, 0) AS bouncing, coalesce(r.held, 0) AS held_requests,
       coalesce(b.n, 0) AS bounce_events, coalesce(bn.n, 0) AS bans,
       coalesce(epoch_us(ml.last_post_at) / 1e6, 0.0) AS last_post_epoch,
       coalesce(epoch_us(ml.created_at) / 1e6, 0.0) AS created_epoch
FROM mailinglist ml
LEFT JOIN (SELECT list_id,
                  count(*) FILTER (WHERE role = 1) AS members,
                  count(*) FILTER (WHERE role = 2) AS owners,
                  count(*) FILTER (WHERE role = 3) AS moderators,
                  count(*) FILTER (WHERE role = 4) AS nonmembers,
                  count(*) FILTER (WHERE role = 1 AND bounce_score > 0) AS bouncing
           FROM membership WHERE list_id IS NOT NULL GROUP BY 1) m ON m.list_id = ml.list_id
LEFT JOIN (SELECT mailing_list_id, count(*) AS held FROM list_request WHERE request_type = 1 GROUP BY 1) r
       ON r.mailing_list_id = ml.id
LEFT JOIN (SELECT list_id, count(*) AS n FROM bounceevent GROUP BY 1) b ON b.list_id = ml.list_id
LEFT JOIN (SELECT list_id, count(*) AS n FROM ban GROUP BY 1) bn ON bn.list_id = ml.list_id
