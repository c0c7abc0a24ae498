-- Every release shown in a release table (the first table with a header cell "Version"), with when it was listed.
WITH tables AS (
    SELECT url, run_date, (ts, fetch_id) AS page,
           regexp_extract_all(list_filter(regexp_extract_all(html, '(?is)<table\b.*?</table>'),
               lambda t: len(list_filter(regexp_extract_all(t, '(?is)<tr\b[^>]*>(.*?)</tr>', 1), lambda r: len(list_filter(regexp_extract_all(r, '(?is)<th\b[^>]*>(.*?)</th>', 1), lambda h: regexp_replace(regexp_replace(regexp_replace(h, '(?s)<[^>]*>', '', 'g'), '(?i)&nbsp;', ' ', 'g'), '^[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+|[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+$', '', 'g') = 'Version')) > 0)) > 0)[1],
               '(?is)<tr\b[^>]*>(.*?)</tr>', 1) AS trs
    FROM fetch_log WHERE error IS NULL
), bodies AS (
    SELECT url, run_date, page, trs[list_position(list_transform(trs, lambda r: len(list_filter(regexp_extract_all(r, '(?is)<th\b[^>]*>(.*?)</th>', 1), lambda h: regexp_replace(regexp_replace(regexp_replace(h, '(?s)<[^>]*>', '', 'g'), '(?i)&nbsp;', ' ', 'g'), '^[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+|[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+$', '', 'g') = 'Version')) > 0), true) + 1:] AS body
    FROM tables WHERE len(trs) > 0
), cells AS (
    SELECT url, run_date, page, regexp_extract_all(unnest(body), '(?is)<t[dh]\b[^>]*>(.*?)</t[dh]>', 1) AS c FROM bodies
), texts AS (
    SELECT url, run_date, page, regexp_replace(regexp_replace(regexp_replace(c[1], '(?s)<[^>]*>', '', 'g'), '(?i)&nbsp;', ' ', 'g'), '^[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+|[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+$', '', 'g') AS version, regexp_replace(regexp_replace(regexp_replace(c[2], '(?s)<[^>]*>', '', 'g'), '(?i)&nbsp;', ' ', 'g'), '^[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+|[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+$', '', 'g') AS d FROM cells
), shown AS (
    SELECT url, run_date, page, version,
           CASE WHEN regexp_full_match(d, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(d, '%Y/%m/%d')::DATE END AS release_date
    FROM texts WHERE version <> ''
), latest AS (SELECT url, max(page) AS latest FROM bodies GROUP BY url)
SELECT url, version, release_date, min(run_date) AS first_seen, max(run_date) AS last_seen, max(page) = any_value(latest) AS listed
FROM shown JOIN latest USING (url) WHERE release_date IS NOT NULL
GROUP BY url, version, release_date
