-- Final result of the fetch-log stream: failed attempts per run day and error class.
WITH once AS (SELECT DISTINCT * FROM fetch_log WHERE error IS NOT NULL)
SELECT run_date,
       CASE WHEN contains(error, 'Timeout') AND contains(error, 'exceeded') THEN 'timeout exceeded'
            WHEN contains(error, 'ERR_TOO_MANY_REDIRECTS') THEN 'too many redirects'
            WHEN contains(error, 'net::ERR_NAME_NOT_RESOLVED') THEN 'DNS error/link dead'
            WHEN contains(error, 'Version or date information not found') THEN 'table data missing'
            WHEN contains(error, 'page.waitForSelector') THEN 'content check failed'
            ELSE 'unexpected error: ' || left(regexp_replace(split_part(error, chr(10), 1), '^\s+|\s+$', '', 'g'), 50) || '...' END AS error_class,
       count(*)::BIGINT AS attempts
FROM once GROUP BY 1, 2
