-- Tracked names added to or removed from the listing between consecutive crawls.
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
), crawls AS (
    SELECT crawl_date, lag(crawl_date) OVER (ORDER BY crawl_date) AS prev_date
    FROM (SELECT DISTINCT crawl_date FROM listing_pages)
), names AS (
    SELECT DISTINCT crawl_date, model FROM listing WHERE lower(socket) IN ('1700', '1851', 'am4', 'am5')
)
SELECT c.crawl_date, n.model, 'added' AS change
FROM crawls c JOIN names n ON n.crawl_date = c.crawl_date
WHERE c.prev_date IS NOT NULL AND NOT EXISTS (SELECT 1 FROM names p WHERE p.crawl_date = c.prev_date AND p.model = n.model)
UNION ALL
SELECT c.crawl_date, p.model, 'removed'
FROM crawls c JOIN names p ON p.crawl_date = c.prev_date
WHERE NOT EXISTS (SELECT 1 FROM names n WHERE n.crawl_date = c.crawl_date AND n.model = p.model)
