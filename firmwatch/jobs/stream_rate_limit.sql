-- Final result of the request stream: requests and excess per client and UTC minute.
WITH once AS (SELECT DISTINCT * FROM requests), keyed AS (
    SELECT CASE WHEN regexp_full_match(ip, '[0-9]{1,3}(\.[0-9]{1,3}){3}:[0-9]+') THEN regexp_extract(ip, '^([^:]*):', 1)
                WHEN regexp_full_match(ip, '\[[^\]]*\]:[0-9]+') THEN regexp_extract(ip, '^\[([^\]]*)\]', 1)
                ELSE ip END AS client,
           date_trunc('minute', timezone('UTC', ts)) AS window_start
    FROM once
)
SELECT client, window_start, count(*)::BIGINT AS requests, greatest(count(*) - 15, 0)::BIGINT AS excess
FROM keyed GROUP BY client, window_start
