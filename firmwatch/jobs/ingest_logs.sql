-- What each day's table of each log holds, and how many logged copies were left out.
WITH rows AS (
    SELECT 'requests' AS log, ts::DATE AS day, request_id::VARCHAR AS key, ts FROM requests
    UNION ALL SELECT 'fetch_log', run_date, fetch_id::VARCHAR, ts FROM fetch_log
    UNION ALL SELECT 'deliveries', ts::DATE, message_id, ts FROM deliveries
)
SELECT log, day, count(DISTINCT key) AS stored, count(*) - count(DISTINCT key) AS copies, min(ts) AS first_ts, max(ts) AS last_ts
FROM rows GROUP BY log, day
