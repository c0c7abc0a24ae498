-- Catalog products whose release page never gave a successful check.
WITH staged AS (
    SELECT fetch_id, url, run_date, pass_no, attempt, ts, error,
           list_filter(regexp_extract_all(html, '(?is)<table\b.*?</table>'),
                       lambda t: len(list_filter(regexp_extract_all(t, '(?is)<tr\b[^>]*>(.*?)</tr>', 1), lambda r: (len(list_filter(regexp_extract_all(r, '(?is)<th\b[^>]*>(.*?)</th>', 1), lambda h: regexp_replace(regexp_replace(regexp_replace(h, '(?s)<[^>]*>', '', 'g'), '(?i)&nbsp;', ' ', 'g'), '^[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+|[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+$', '', 'g') = 'Version')) > 0))) > 0)[1] AS tbl
    FROM fetch_log
), staged_rows AS (
    SELECT *, regexp_extract_all(tbl, '(?is)<tr\b[^>]*>(.*?)</tr>', 1) AS trs FROM staged
), staged_body AS (
    SELECT *, list_position(list_transform(trs, lambda r: (len(list_filter(regexp_extract_all(r, '(?is)<th\b[^>]*>(.*?)</th>', 1), lambda h: regexp_replace(regexp_replace(regexp_replace(h, '(?s)<[^>]*>', '', 'g'), '(?i)&nbsp;', ' ', 'g'), '^[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+|[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+$', '', 'g') = 'Version')) > 0)), true) AS hp FROM staged_rows
), staged_body2 AS (
    SELECT *, CASE WHEN coalesce(hp, 0) > 0 THEN trs[hp + 1] END AS brow FROM staged_body
), staged_cells AS (
    SELECT *, regexp_extract_all(brow, '(?is)<t[dh]\b[^>]*>(.*?)</t[dh]>', 1) AS cs FROM staged_body2
), staged_vals AS (
    SELECT *, regexp_replace(regexp_replace(regexp_replace(cs[1], '(?s)<[^>]*>', '', 'g'), '(?i)&nbsp;', ' ', 'g'), '^[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+|[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+$', '', 'g') AS v, regexp_replace(regexp_replace(regexp_replace(cs[2], '(?s)<[^>]*>', '', 'g'), '(?i)&nbsp;', ' ', 'g'), '^[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+|[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+$', '', 'g') AS d FROM staged_cells
), extracted AS (
    SELECT fetch_id, url, run_date, pass_no, attempt, ts,
           CASE WHEN error IS NULL AND coalesce(v, '') <> '' AND coalesce(d, '') <> '' THEN v END AS version,
           CASE WHEN error IS NULL AND coalesce(v, '') <> '' AND coalesce(d, '') <> '' THEN (CASE WHEN regexp_full_match(d, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(d, '%Y/%m/%d')::DATE END) END AS release_date,
           CASE WHEN error IS NOT NULL THEN error
                WHEN coalesce(v, '') = '' OR coalesce(d, '') = '' THEN 'Version or date information not found.' END AS error
    FROM staged_vals
), once AS (SELECT DISTINCT * FROM extracted),
per_url AS (
    SELECT url, max(CASE WHEN error IS NULL THEN 1 ELSE 0 END) AS ok, count(*) AS n,
           arg_max(error, (ts, fetch_id)) AS last_error
    FROM once GROUP BY url
)
SELECT m.id, m.model, m.biospage, coalesce(p.n, 0)::BIGINT AS attempts, p.last_error
FROM models m LEFT JOIN per_url p ON m.biospage = p.url
WHERE m.biospage IS NOT NULL AND m.biospage <> '' AND coalesce(p.ok, 0) = 0
