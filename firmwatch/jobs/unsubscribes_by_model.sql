-- Unsubscribe requests per subscribed product relative to its subscriber count.
WITH unsubs AS (
    SELECT request_id, email FROM (SELECT DISTINCT * FROM requests) WHERE action = 'unsubscribe' AND email IS NOT NULL
), valid AS (
    SELECT * FROM subscribers WHERE mobo IS NOT NULL AND mobo <> 'dummy'
), pairs AS (
    SELECT s.mobo FROM unsubs u JOIN valid s ON s.email = u.email
), counts AS (SELECT mobo, count(*) AS subscribers FROM valid GROUP BY mobo)
SELECT p.mobo, count(*)::BIGINT AS requests, c.subscribers::BIGINT AS subscribers, count(*)::DOUBLE / c.subscribers AS rate
FROM pairs p JOIN counts c USING (mobo) GROUP BY p.mobo, c.subscribers
