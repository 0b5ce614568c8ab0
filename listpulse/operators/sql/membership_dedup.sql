SELECT DISTINCT * FROM membership
