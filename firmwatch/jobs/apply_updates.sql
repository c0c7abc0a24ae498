-- The catalog with the 2026-12-31 releases overlaid by id.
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
), attempts_once AS (
    SELECT DISTINCT * FROM extracted
), ordered_attempts AS (
    SELECT *,
           row_number() OVER (PARTITION BY run_date, url ORDER BY CASE WHEN error IS NULL THEN 0 ELSE 1 END,
                              pass_no, attempt, ts, fetch_id) AS first_rank,
           row_number() OVER (PARTITION BY run_date, url ORDER BY pass_no DESC, attempt DESC, ts DESC, fetch_id DESC) AS last_rank,
           count(*) OVER (PARTITION BY run_date, url) AS n,
           max(CASE WHEN error IS NULL THEN 1 ELSE 0 END) OVER (PARTITION BY run_date, url) AS any_ok
    FROM attempts_once
), observations AS (
    SELECT f.run_date, f.url,
           CASE WHEN f.any_ok = 1 THEN f.version END AS version,
           CASE WHEN f.any_ok = 1 THEN f.release_date END AS release_date,
           CASE WHEN f.any_ok = 1 THEN NULL ELSE l.error END AS error,
           f.n AS attempts
    FROM ordered_attempts f
    JOIN ordered_attempts l ON l.run_date = f.run_date AND l.url = f.url AND l.last_rank = 1
    WHERE f.first_rank = 1
), models_t AS (
    SELECT id, model, maker, socket, link, biospage, heldversion, (CASE WHEN regexp_full_match(helddate, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(helddate, '%Y/%m/%d')::DATE END) AS helddate, (CASE WHEN regexp_full_match(release, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(release, '%Y/%m/%d')::DATE END) AS release
    FROM models
), products AS (
    SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY model ORDER BY id) AS rn FROM models_t) WHERE rn = 1
), changes AS (
    SELECT m.id, o.version AS new_version, o.release_date AS new_date
    FROM models_t m JOIN observations o ON m.biospage = o.url
    WHERE o.run_date = DATE '2026-12-31' AND o.release_date IS NOT NULL
      AND (m.helddate IS NULL OR o.release_date > m.helddate)
)
SELECT m.id, m.model, m.maker, m.socket, m.link, m.biospage,
       CASE WHEN c.id IS NOT NULL THEN c.new_version ELSE m.heldversion END AS heldversion,
       CASE WHEN c.id IS NOT NULL THEN c.new_date ELSE m.helddate END AS helddate,
       m.release
FROM models_t m LEFT JOIN changes c ON m.id = c.id
