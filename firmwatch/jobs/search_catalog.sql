-- Public table rows on socket AM5 or 1700 whose model, maker or socket text contains 'pro' in any case.
WITH listing AS (
    SELECT row_number() OVER (ORDER BY lower(socket), model, id)::BIGINT AS rank, id, model, maker, socket
    FROM models
    WHERE link IS NOT NULL AND link <> '' AND biospage IS NOT NULL AND biospage <> ''
)
SELECT id, rank, model, maker, socket FROM listing
WHERE socket IN ('AM5', '1700') AND contains(lower(concat_ws(' ', model, maker, socket)), 'pro')
