-- Unknown tracked-socket names of the 2026-12-27 crawl, first occurrence per name.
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
), known AS (
    SELECT model FROM models UNION SELECT model FROM catalog_snapshot
), fresh AS (
    SELECT *, row_number() OVER (PARTITION BY model ORDER BY page_id, pos) AS rn
    FROM listing
    WHERE crawl_date = DATE '2026-12-27' AND lower(socket) IN ('1700', '1851', 'am4', 'am5')
      AND model NOT IN (SELECT model FROM known)
)
SELECT model, socket, platform, page_id, pos FROM fresh WHERE rn = 1
