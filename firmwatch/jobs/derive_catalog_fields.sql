-- Maker, slug and product link of every readable listing entry.
WITH pages AS (
    SELECT page_id, NULLIF(regexp_extract(html, '(?is)allmodels\s*=\s*(\[.*?\]\])', 1), '') AS arr
    FROM catalog_pages
), listed AS (
    SELECT page_id, regexp_extract_all(arr, '\[([^\[\]]*)\]', 1) AS entries FROM pages WHERE arr IS NOT NULL
), exploded AS (
    SELECT page_id, UNNEST(range(len(entries))) AS pos, UNNEST(entries) AS entry FROM listed
), fields AS (
    SELECT page_id, pos, regexp_extract_all(entry, '''([^'']*)''', 1) AS s FROM exploded
), derived AS (
    SELECT page_id, CAST(pos AS INTEGER) AS pos, s[1] AS model,
           CASE WHEN coalesce(contains(lower(s[3]), 'intel'), false) THEN 'Intel' ELSE 'AMD' END AS maker,
           replace(regexp_replace(s[1], '[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]', '%20', 'g'), '/', '') AS slug
    FROM fields
)
SELECT page_id, pos, model, maker, slug, 'https://mbvendor.example/mb/' || lower(maker) || '/' || slug AS link
FROM derived
