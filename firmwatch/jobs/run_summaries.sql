-- Counters of the discovery, release-check and notify reports.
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
), subs_t AS (
    SELECT id, email, mobo, givenversion, (CASE WHEN regexp_full_match(givendate, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(givendate, '%Y/%m/%d')::DATE END) AS givendate, (CASE WHEN regexp_full_match(lastcontacted, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(lastcontacted, '%Y/%m/%d')::DATE END) AS lastcontacted,
           verified, (CASE WHEN regexp_full_match(signupdate, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(signupdate, '%Y/%m/%d')::DATE END) AS signupdate, donator
    FROM subscribers
), classified AS (
    SELECT s.*, p.id AS product_id, p.helddate AS p_helddate, p.heldversion AS p_heldversion, p.socket AS p_socket,
           p.biospage AS p_biospage,
           CASE WHEN s.id = 'dummy' THEN 'sentinel'
                WHEN p.id IS NULL THEN 'orphan'
                WHEN s.verified = false AND CAST(s.signupdate AS TIMESTAMP) < TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 50 HOUR THEN 'expired'
                WHEN p.helddate IS NOT NULL AND (s.givendate IS NULL OR s.givendate < p.helddate) THEN 'due'
                ELSE 'current' END AS status
    FROM subs_t s LEFT JOIN products p ON s.mobo = p.model
), known AS (
    SELECT model FROM models UNION SELECT model FROM catalog_snapshot
), fresh AS (
    SELECT *, row_number() OVER (PARTITION BY model ORDER BY page_id, pos) AS rn
    FROM listing
    WHERE crawl_date = DATE '2026-12-27' AND lower(socket) IN ('1700', '1851', 'am4', 'am5')
      AND model NOT IN (SELECT model FROM known)
), candidates AS (
    SELECT model,
           CASE WHEN coalesce(contains(lower(platform), 'intel'), false) THEN 'intel' ELSE 'amd' END AS mk,
           replace(regexp_replace(model, '[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]', '%20', 'g'), '/', '') AS slug
    FROM fresh WHERE rn = 1
), urls AS (
    SELECT model, 'https://www.mbvendor.example/mb/' || mk || '/' || slug || '/bios.html' AS url FROM candidates
    UNION ALL SELECT model, 'https://www.mbvendor.example/mb/' || mk || '/' || slug || '/bios1.html' FROM candidates
    UNION ALL SELECT model, 'https://pg.mbvendor.example/mb/' || mk || '/' || slug || '/bios.html' FROM candidates
    UNION ALL SELECT model, 'https://pg.mbvendor.example/mb/' || mk || '/' || slug || '/bios1.html' FROM candidates
), valid AS (
    SELECT DISTINCT url FROM extracted WHERE run_date = DATE '2026-12-27' AND error IS NULL
), merged_names AS (
    SELECT DISTINCT model FROM known
), receipts AS (
    SELECT user_id,
           max(CASE WHEN ok THEN 1 ELSE 0 END) AS any_ok,
           max(CASE WHEN ok = false THEN 1 ELSE 0 END) AS any_failed
    FROM (SELECT DISTINCT * FROM deliveries)
    WHERE kind = 'update' AND CAST(timezone('UTC', ts) AS DATE) = DATE '2026-12-31'
    GROUP BY user_id
), ordered AS (
    SELECT c.id, c.status, c.donator,
           (c.status = 'due' AND coalesce(r.any_failed, 0) = 1 AND coalesce(r.any_ok, 0) = 0) AS failed
    FROM classified c LEFT JOIN receipts r ON r.user_id = c.id WHERE c.id <> 'dummy'
), sends AS (
    SELECT *, coalesce(sum(CASE WHEN status = 'due' AND NOT failed THEN 1 ELSE 0 END)
                       OVER (ORDER BY coalesce(donator, false) DESC, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) < 160 AS reached
    FROM ordered
)
SELECT 'New Motherboards' AS title,
       (SELECT count(*) FROM merged_names)::BIGINT AS total,
       (SELECT count(*) FROM candidates)::BIGINT AS success,
       (SELECT count(*) FROM candidates c WHERE NOT EXISTS (SELECT 1 FROM urls u WHERE u.model = c.model AND u.url IN (SELECT url FROM valid)))::BIGINT AS errors,
       CAST(NULL AS BIGINT) AS users_deleted
UNION ALL
SELECT 'BIOS Update',
       (SELECT count(*) FROM models)::BIGINT,
       (SELECT count(*) FROM models_t m JOIN observations o ON m.biospage = o.url
         WHERE o.run_date = DATE '2026-12-31' AND o.release_date IS NOT NULL AND (m.helddate IS NULL OR o.release_date > m.helddate))::BIGINT,
       (SELECT count(*) FROM models m WHERE m.biospage IS NOT NULL AND m.biospage <> '' AND EXISTS (
            SELECT 1 FROM observations o WHERE o.run_date = DATE '2026-12-31' AND o.url = m.biospage AND o.error IS NOT NULL))::BIGINT,
       NULL
UNION ALL
SELECT 'Notification Check',
       (SELECT count(*) FROM subscribers)::BIGINT,
       (SELECT count(*) FROM sends WHERE reached AND status = 'due' AND NOT failed)::BIGINT,
       (SELECT count(*) FROM sends WHERE reached AND (status = 'orphan' OR failed))::BIGINT,
       (SELECT count(*) FROM sends WHERE reached AND status = 'expired')::BIGINT
