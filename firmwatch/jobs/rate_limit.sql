-- Requests beyond 15 per client and UTC minute.
WITH once AS (SELECT DISTINCT * FROM requests), keyed AS (
    SELECT request_id, ts,
           CASE WHEN regexp_full_match(ip, '[0-9]{1,3}(\.[0-9]{1,3}){3}:[0-9]+') THEN regexp_extract(ip, '^([^:]*):', 1)
                WHEN regexp_full_match(ip, '\[[^\]]*\]:[0-9]+') THEN regexp_extract(ip, '^\[([^\]]*)\]', 1)
                ELSE ip END AS client,
           date_trunc('minute', timezone('UTC', ts)) AS window_start
    FROM once
)
SELECT request_id, client, window_start,
       row_number() OVER (PARTITION BY client, window_start ORDER BY ts, request_id)::BIGINT AS position,
       row_number() OVER (PARTITION BY client, window_start ORDER BY ts, request_id) > 15 AS flagged
FROM keyed
