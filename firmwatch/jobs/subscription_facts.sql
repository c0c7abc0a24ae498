-- Subscribers with their product's fields, plus products with a held date and no subscriber.
WITH models_t AS (
    SELECT id, model, maker, socket, link, biospage, heldversion, (CASE WHEN regexp_full_match(helddate, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(helddate, '%Y/%m/%d')::DATE END) AS helddate, (CASE WHEN regexp_full_match(release, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(release, '%Y/%m/%d')::DATE END) AS release
    FROM models
), products AS (
    SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY model ORDER BY id) AS rn FROM models_t) WHERE rn = 1
), subs_t AS (
    SELECT id, email, mobo, givenversion, (CASE WHEN regexp_full_match(givendate, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(givendate, '%Y/%m/%d')::DATE END) AS givendate, (CASE WHEN regexp_full_match(lastcontacted, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(lastcontacted, '%Y/%m/%d')::DATE END) AS lastcontacted,
           verified, (CASE WHEN regexp_full_match(signupdate, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(signupdate, '%Y/%m/%d')::DATE END) AS signupdate, donator
    FROM subscribers
)
SELECT s.mobo, s.signupdate, s.lastcontacted, s.givendate, p.socket, p.maker, p.helddate, p.heldversion
FROM subs_t s LEFT JOIN products p ON p.model = s.mobo
WHERE s.mobo IS NOT NULL AND s.mobo <> 'dummy'
UNION ALL
SELECT p.model, NULL, NULL, NULL, p.socket, p.maker, p.helddate, p.heldversion
FROM products p
WHERE p.helddate IS NOT NULL AND NOT EXISTS (SELECT 1 FROM subscribers s WHERE s.mobo = p.model)
