SELECT id, list_id, count(*) AS copies FROM membership
GROUP BY id, list_id, role, address_id, user_id, bounce_score, last_bounce_received,
         total_warnings_sent, delivery_status, moderation_action
HAVING count(*) > 1
