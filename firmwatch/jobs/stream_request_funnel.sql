-- Final result of the request stream: requests and honeypot spam per UTC hour and action.
WITH once AS (SELECT DISTINCT * FROM requests)
SELECT date_trunc('hour', timezone('UTC', ts)) AS hour_start, action, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE action = 'submit' AND honeypot IS NOT NULL AND honeypot <> '')::BIGINT AS spam
FROM once GROUP BY 1, 2
