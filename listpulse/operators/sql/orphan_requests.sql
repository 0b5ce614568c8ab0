SELECT DISTINCT id, mailing_list_id, request_type FROM list_request r
WHERE mailing_list_id IS NULL OR NOT EXISTS (SELECT 1 FROM mailinglist ml WHERE ml.id = r.mailing_list_id)
