-- Catalog rows of product names chosen in submissions, with the number of submissions naming them.
WITH models_t AS (
    SELECT id, model, maker, socket, link, biospage, heldversion, (CASE WHEN regexp_full_match(helddate, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(helddate, '%Y/%m/%d')::DATE END) AS helddate, (CASE WHEN regexp_full_match(release, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(release, '%Y/%m/%d')::DATE END) AS release
    FROM models
), products AS (
    SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY model ORDER BY id) AS rn FROM models_t) WHERE rn = 1
), named AS (
    SELECT selected_mobo AS model, count(DISTINCT request_id)::BIGINT AS requests
    FROM requests WHERE action = 'submit' AND selected_mobo IS NOT NULL AND selected_mobo <> ''
    GROUP BY selected_mobo
)
SELECT n.model, p.id, p.socket, p.heldversion, p.helddate, n.requests FROM named n JOIN products p ON p.model = n.model
