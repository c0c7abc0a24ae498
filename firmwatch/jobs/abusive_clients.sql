-- Clients with requests over the limit or honeypot submissions.
WITH once AS (SELECT DISTINCT * FROM requests), keyed AS (
    SELECT request_id, ts, action, honeypot,
           CASE WHEN regexp_full_match(ip, '[0-9]{1,3}(\.[0-9]{1,3}){3}:[0-9]+') THEN regexp_extract(ip, '^([^:]*):', 1)
                WHEN regexp_full_match(ip, '\[[^\]]*\]:[0-9]+') THEN regexp_extract(ip, '^\[([^\]]*)\]', 1)
                ELSE ip END AS client,
           date_trunc('minute', timezone('UTC', ts)) AS window_start
    FROM once
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY client, window_start ORDER BY ts, request_id) > 15 AS flagged FROM keyed
)
SELECT client, count(*)::BIGINT AS requests, count(*) FILTER (WHERE flagged)::BIGINT AS flagged,
       count(*) FILTER (WHERE action = 'submit' AND honeypot IS NOT NULL AND honeypot <> '')::BIGINT AS spam,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ranked GROUP BY client
HAVING count(*) FILTER (WHERE flagged) > 0 OR count(*) FILTER (WHERE action = 'submit' AND honeypot IS NOT NULL AND honeypot <> '') > 0
