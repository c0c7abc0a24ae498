-- Listing entries of every stored listing page, or one error row per page without a listing.
WITH pages AS (
    SELECT page_id,
           CAST(timezone('UTC', fetched_at) AS DATE) AS crawl_date,
           NULLIF(regexp_extract(html, '(?is)allmodels\s*=\s*(\[.*?\]\])', 1), '') AS arr
    FROM catalog_pages
), listed AS (
    SELECT page_id, crawl_date, regexp_extract_all(arr, '\[([^\[\]]*)\]', 1) AS entries
    FROM pages WHERE arr IS NOT NULL
), exploded AS (
    SELECT page_id, crawl_date,
           UNNEST(range(len(entries))) AS pos,
           UNNEST(entries) AS entry
    FROM listed
), fields AS (
    SELECT page_id, crawl_date, pos, regexp_extract_all(entry, '''([^'']*)''', 1) AS s FROM exploded
)
SELECT page_id, crawl_date, CAST(pos AS INTEGER) AS pos, s[1] AS model, s[2] AS socket, s[3] AS platform,
       CAST(NULL AS VARCHAR) AS error
FROM fields
UNION ALL
SELECT page_id, crawl_date, CAST(NULL AS INTEGER), NULL, NULL, NULL, 'Failed to find allmodels array in the page.'
FROM pages WHERE arr IS NULL
