-- Final result of the receipt stream: sent, failed and unknown receipts per UTC day.
WITH once AS (SELECT DISTINCT * FROM deliveries)
SELECT CAST(timezone('UTC', ts) AS DATE) AS day,
       count(*) FILTER (WHERE ok = true)::BIGINT AS sent,
       count(*) FILTER (WHERE ok = false)::BIGINT AS failed,
       count(*) FILTER (WHERE ok IS NULL)::BIGINT AS unknown
FROM once GROUP BY 1
