-- Outcome of every unsubscribe request in time order; the first request for a held email deletes it.
WITH unsubs AS (
    SELECT request_id, ts, email FROM (SELECT DISTINCT * FROM requests) WHERE action = 'unsubscribe'
), held AS (
    SELECT email, count(*) AS n FROM subscribers WHERE id <> 'dummy' AND email IS NOT NULL GROUP BY email
), ordered AS (
    SELECT u.*, row_number() OVER (PARTITION BY u.email ORDER BY u.ts, u.request_id) AS k, h.n
    FROM unsubs u LEFT JOIN held h ON h.email = u.email
)
SELECT request_id, email,
       CASE WHEN email IS NULL OR email = '' THEN 'missing'
            WHEN k = 1 AND coalesce(n, 0) > 0 THEN 'deleted' ELSE 'not_found' END AS outcome,
       CASE WHEN email IS NOT NULL AND email <> '' AND k = 1 AND coalesce(n, 0) > 0 THEN n ELSE 0 END::BIGINT AS deleted_ids
FROM ordered
