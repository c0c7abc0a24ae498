-- Failed receipts per first line of the provider error.
WITH failed AS (SELECT DISTINCT * FROM deliveries WHERE ok = false)
SELECT regexp_replace(split_part(error, chr(10), 1), '^\s+|\s+$', '', 'g') AS error_line,
       count(*)::BIGINT AS failed, count(DISTINCT user_id)::BIGINT AS users, min(ts) AS first_ts, max(ts) AS last_ts
FROM failed GROUP BY 1
