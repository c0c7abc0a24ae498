-- Mails per UTC day against the daily limit of 200.
WITH once AS (SELECT DISTINCT * FROM deliveries)
SELECT CAST(timezone('UTC', ts) AS DATE) AS day,
       count(*) FILTER (WHERE ok = true)::BIGINT AS sent,
       count(*) FILTER (WHERE ok = false)::BIGINT AS failed,
       count(*) FILTER (WHERE ok IS NULL)::BIGINT AS unknown,
       greatest(200 - count(*) FILTER (WHERE ok = true), 0)::BIGINT AS remaining,
       count(*) FILTER (WHERE ok = true) > 200 AS over_limit
FROM once GROUP BY 1
