-- Catalog rows (or error rows) for the new products of the 2026-12-27 crawl.
WITH listing_pages AS (
    SELECT page_id, CAST(timezone('UTC', fetched_at) AS DATE) AS crawl_date,
           NULLIF(regexp_extract(html, '(?is)allmodels\s*=\s*(\[.*?\]\])', 1), '') AS arr
    FROM catalog_pages
), listing_exploded AS (
    SELECT page_id, crawl_date, UNNEST(range(len(e))) AS pos, UNNEST(e) AS entry
    FROM (SELECT page_id, crawl_date, regexp_extract_all(arr, '\[([^\[\]]*)\]', 1) AS e FROM listing_pages WHERE arr IS NOT NULL)
), listing AS (
    SELECT page_id, crawl_date, CAST(pos AS INTEGER) AS pos, s[1] AS model, s[2] AS socket, s[3] AS platform
    FROM (SELECT page_id, crawl_date, pos, regexp_extract_all(entry, '''([^'']*)''', 1) AS s FROM listing_exploded)
), staged AS (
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
), known AS (
    SELECT model FROM models UNION SELECT model FROM catalog_snapshot
), fresh AS (
    SELECT *, row_number() OVER (PARTITION BY model ORDER BY page_id, pos) AS rn
    FROM listing
    WHERE crawl_date = DATE '2026-12-27' AND lower(socket) IN ('1700', '1851', 'am4', 'am5')
      AND model NOT IN (SELECT model FROM known)
), candidates AS (
    SELECT model, socket,
           CASE WHEN coalesce(contains(lower(platform), 'intel'), false) THEN 'Intel' ELSE 'AMD' END AS maker,
           replace(regexp_replace(model, '[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]', '%20', 'g'), '/', '') AS slug
    FROM fresh WHERE rn = 1
), urls AS (
    SELECT model, 0 AS candidate, 'https://www.mbvendor.example/mb/' || lower(maker) || '/' || slug || '/bios.html' AS url FROM candidates
    UNION ALL SELECT model, 1, 'https://www.mbvendor.example/mb/' || lower(maker) || '/' || slug || '/bios1.html' FROM candidates
    UNION ALL SELECT model, 2, 'https://pg.mbvendor.example/mb/' || lower(maker) || '/' || slug || '/bios.html' FROM candidates
    UNION ALL SELECT model, 3, 'https://pg.mbvendor.example/mb/' || lower(maker) || '/' || slug || '/bios1.html' FROM candidates
), hits AS (
    SELECT url, version, release_date, row_number() OVER (PARTITION BY url ORDER BY ts, fetch_id) AS rn
    FROM extracted WHERE run_date = DATE '2026-12-27' AND error IS NULL
), best AS (
    SELECT u.model, u.url, h.version, h.release_date,
           row_number() OVER (PARTITION BY u.model ORDER BY u.candidate) AS rn
    FROM urls u JOIN hits h ON h.url = u.url AND h.rn = 1
)
SELECT c.model, c.maker, c.socket,
       CASE WHEN b.url IS NOT NULL THEN 'https://mbvendor.example/mb/' || lower(c.maker) || '/' || c.slug END AS link,
       b.url AS biospage, b.version AS heldversion, b.release_date AS helddate, b.release_date AS release,
       CASE WHEN b.url IS NULL THEN 'No valid BIOS page URL found for ' || c.model END AS error
FROM candidates c LEFT JOIN best b ON b.model = c.model AND b.rn = 1
