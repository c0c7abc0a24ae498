-- Outcome of every confirm request: verified when the token is a stored subscriber id.
SELECT r.request_id, r.token,
       CASE WHEN EXISTS (SELECT 1 FROM subscribers s WHERE s.id = r.token) THEN 'verified' ELSE 'invalid_or_expired' END AS outcome
FROM (SELECT DISTINCT * FROM requests) r WHERE r.action = 'confirm'
