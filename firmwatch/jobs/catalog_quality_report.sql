-- Rows, nulls, empty strings and invalid date text per column of both tables.
WITH m AS (SELECT * FROM models), s AS (SELECT * FROM subscribers)
SELECT 'models' AS table_name, c.column_name, (SELECT count(*) FROM m)::BIGINT AS rows, c.nulls::BIGINT AS nulls,
       c.empties::BIGINT AS empties, c.invalid_dates::BIGINT AS invalid_dates
FROM (
    SELECT 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS nulls, count(*) FILTER (WHERE id = '') AS empties, NULL AS invalid_dates FROM m
    UNION ALL SELECT 'model', count(*) FILTER (WHERE model IS NULL), count(*) FILTER (WHERE model = ''), NULL FROM m
    UNION ALL SELECT 'maker', count(*) FILTER (WHERE maker IS NULL), count(*) FILTER (WHERE maker = ''), NULL FROM m
    UNION ALL SELECT 'socket', count(*) FILTER (WHERE socket IS NULL), count(*) FILTER (WHERE socket = ''), NULL FROM m
    UNION ALL SELECT 'link', count(*) FILTER (WHERE link IS NULL), count(*) FILTER (WHERE link = ''), NULL FROM m
    UNION ALL SELECT 'biospage', count(*) FILTER (WHERE biospage IS NULL), count(*) FILTER (WHERE biospage = ''), NULL FROM m
    UNION ALL SELECT 'heldversion', count(*) FILTER (WHERE heldversion IS NULL), count(*) FILTER (WHERE heldversion = ''), NULL FROM m
    UNION ALL SELECT 'helddate', count(*) FILTER (WHERE helddate IS NULL), count(*) FILTER (WHERE helddate = ''),
                     count(*) FILTER (WHERE helddate IS NOT NULL AND (CASE WHEN regexp_full_match(helddate, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(helddate, '%Y/%m/%d')::DATE END) IS NULL) FROM m
    UNION ALL SELECT 'release', count(*) FILTER (WHERE release IS NULL), count(*) FILTER (WHERE release = ''),
                     count(*) FILTER (WHERE release IS NOT NULL AND (CASE WHEN regexp_full_match(release, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(release, '%Y/%m/%d')::DATE END) IS NULL) FROM m
) c
UNION ALL
SELECT 'subscribers', c.column_name, (SELECT count(*) FROM s)::BIGINT, c.nulls::BIGINT, c.empties::BIGINT, c.invalid_dates::BIGINT
FROM (
    SELECT 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS nulls, count(*) FILTER (WHERE id = '') AS empties, NULL AS invalid_dates FROM s
    UNION ALL SELECT 'email', count(*) FILTER (WHERE email IS NULL), count(*) FILTER (WHERE email = ''), NULL FROM s
    UNION ALL SELECT 'mobo', count(*) FILTER (WHERE mobo IS NULL), count(*) FILTER (WHERE mobo = ''), NULL FROM s
    UNION ALL SELECT 'givenversion', count(*) FILTER (WHERE givenversion IS NULL), count(*) FILTER (WHERE givenversion = ''), NULL FROM s
    UNION ALL SELECT 'givendate', count(*) FILTER (WHERE givendate IS NULL), count(*) FILTER (WHERE givendate = ''),
                     count(*) FILTER (WHERE givendate IS NOT NULL AND (CASE WHEN regexp_full_match(givendate, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(givendate, '%Y/%m/%d')::DATE END) IS NULL) FROM s
    UNION ALL SELECT 'lastcontacted', count(*) FILTER (WHERE lastcontacted IS NULL), count(*) FILTER (WHERE lastcontacted = ''),
                     count(*) FILTER (WHERE lastcontacted IS NOT NULL AND (CASE WHEN regexp_full_match(lastcontacted, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(lastcontacted, '%Y/%m/%d')::DATE END) IS NULL) FROM s
    UNION ALL SELECT 'verified', count(*) FILTER (WHERE verified IS NULL), 0, NULL FROM s
    UNION ALL SELECT 'signupdate', count(*) FILTER (WHERE signupdate IS NULL), count(*) FILTER (WHERE signupdate = ''),
                     count(*) FILTER (WHERE signupdate IS NOT NULL AND (CASE WHEN regexp_full_match(signupdate, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(signupdate, '%Y/%m/%d')::DATE END) IS NULL) FROM s
    UNION ALL SELECT 'donator', count(*) FILTER (WHERE donator IS NULL), 0, NULL FROM s
) c
