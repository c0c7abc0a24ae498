-- Subscribers due an alert after all observed releases are applied to the catalog, as of 2027-01-01 00:00 UTC.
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
), models_t AS (
    SELECT id, model, maker, socket, link, biospage, heldversion, (CASE WHEN regexp_full_match(helddate, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(helddate, '%Y/%m/%d')::DATE END) AS helddate, (CASE WHEN regexp_full_match(release, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(release, '%Y/%m/%d')::DATE END) AS release
    FROM models
), products AS (
    SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY model ORDER BY id) AS rn FROM models_t) WHERE rn = 1
), obs AS (
    SELECT m.id, m.helddate AS seed, e.release_date, e.version, e.ts, e.fetch_id
    FROM extracted e JOIN models_t m ON m.biospage = e.url
    WHERE e.release_date IS NOT NULL
), best AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY release_date DESC, ts, fetch_id) AS rn FROM obs
), changes AS (
    SELECT id, version, release_date, ts FROM best WHERE rn = 1 AND (seed IS NULL OR release_date > seed)
), catalog AS (
    SELECT p.id, p.model, CASE WHEN c.id IS NULL THEN p.heldversion ELSE c.version END AS heldversion,
           coalesce(c.release_date, p.helddate) AS helddate, c.ts AS observed_at
    FROM products p LEFT JOIN changes c ON c.id = p.id
), subs_t AS (
    SELECT id, email, mobo, givenversion, (CASE WHEN regexp_full_match(givendate, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(givendate, '%Y/%m/%d')::DATE END) AS givendate, (CASE WHEN regexp_full_match(lastcontacted, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(lastcontacted, '%Y/%m/%d')::DATE END) AS lastcontacted,
           verified, (CASE WHEN regexp_full_match(signupdate, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(signupdate, '%Y/%m/%d')::DATE END) AS signupdate, donator
    FROM subscribers
)
SELECT s.id, s.mobo, c.heldversion AS version, c.helddate AS release_date, c.observed_at
FROM subs_t s JOIN catalog c ON s.mobo = c.model
WHERE s.id <> 'dummy'
  AND NOT coalesce(s.verified = false AND CAST(s.signupdate AS TIMESTAMP) < TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 50 HOUR, false)
  AND c.helddate IS NOT NULL AND (s.givendate IS NULL OR s.givendate < c.helddate)
