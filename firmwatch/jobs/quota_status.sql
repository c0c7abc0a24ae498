-- The report's quota line at 2026-12-31 21:47:30 UTC.
WITH used AS (
    SELECT count(DISTINCT message_id)::BIGINT AS used FROM deliveries
    WHERE ok = true AND timezone('UTC', ts) >= TIMESTAMP '2026-12-31 00:00:00' AND timezone('UTC', ts) <= TIMESTAMP '2026-12-31 21:47:30'
)
SELECT DATE '2026-12-31' AS day, used, greatest(200 - used, 0)::BIGINT AS remaining, 'in 2h 13m' AS reset_in,
       CAST(used AS VARCHAR) || '/200 daily emails used (resets in 2h 13m)' AS line
FROM used
