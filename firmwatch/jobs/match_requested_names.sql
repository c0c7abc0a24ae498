-- The public table's products whose text holds a requested name, by scanning the table for each name.
WITH asked AS (
    SELECT selected_mobo AS requested, count(DISTINCT request_id) AS requests,
           trim(regexp_replace(selected_mobo, '\s+', ' ', 'g'), ' ') AS term
    FROM requests WHERE action = 'submit' AND selected_mobo <> '' GROUP BY selected_mobo
), listed AS (SELECT * FROM models WHERE link <> '' AND biospage <> '')
SELECT requested, requests, id, model
FROM asked LEFT JOIN listed ON term <> '' AND contains(lower(concat_ws(' ', model, maker, socket)), lower(term))
