-- Subscribers per socket from the popularity counts, with each socket's share.
WITH models_t AS (
    SELECT id, model, maker, socket, link, biospage, heldversion, (CASE WHEN regexp_full_match(helddate, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(helddate, '%Y/%m/%d')::DATE END) AS helddate, (CASE WHEN regexp_full_match(release, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(release, '%Y/%m/%d')::DATE END) AS release
    FROM models
), products AS (
    SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY model ORDER BY id) AS rn FROM models_t) WHERE rn = 1
), subs_t AS (
    SELECT id, email, mobo, givenversion, (CASE WHEN regexp_full_match(givendate, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(givendate, '%Y/%m/%d')::DATE END) AS givendate, (CASE WHEN regexp_full_match(lastcontacted, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(lastcontacted, '%Y/%m/%d')::DATE END) AS lastcontacted,
           verified, (CASE WHEN regexp_full_match(signupdate, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(signupdate, '%Y/%m/%d')::DATE END) AS signupdate, donator
    FROM subscribers
), counts AS (
    SELECT s.mobo, p.socket, count(*) AS count
    FROM subs_t s JOIN products p ON p.model = s.mobo
    WHERE s.mobo <> 'dummy' AND s.signupdate IS NOT NULL
      AND p.socket IS NOT NULL AND p.socket <> '' AND p.maker IS NOT NULL AND p.maker <> ''
    GROUP BY s.mobo, p.socket, p.maker
)
SELECT socket, sum(count)::BIGINT AS count, sum(count)::DOUBLE / (SELECT sum(count) FROM counts) AS share
FROM counts GROUP BY socket
