-- The request log with only the emails and tokens that a stored subscriber has.
SELECT DISTINCT request_id, ts, action,
       CASE WHEN email IN (SELECT email FROM subscribers WHERE email IS NOT NULL) THEN email END AS email,
       selected_mobo,
       CASE WHEN token IN (SELECT id FROM subscribers) THEN token END AS token
FROM requests
