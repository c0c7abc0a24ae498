-- Subscribers and recent signups per product as of 2026-12-22, most popular first.
WITH models_t AS (
    SELECT id, model, maker, socket, link, biospage, heldversion, (CASE WHEN regexp_full_match(helddate, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(helddate, '%Y/%m/%d')::DATE END) AS helddate, (CASE WHEN regexp_full_match(release, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(release, '%Y/%m/%d')::DATE END) AS release
    FROM models
), products AS (
    SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY model ORDER BY id) AS rn FROM models_t) WHERE rn = 1
), subs_t AS (
    SELECT id, email, mobo, givenversion, (CASE WHEN regexp_full_match(givendate, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(givendate, '%Y/%m/%d')::DATE END) AS givendate, (CASE WHEN regexp_full_match(lastcontacted, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(lastcontacted, '%Y/%m/%d')::DATE END) AS lastcontacted,
           verified, (CASE WHEN regexp_full_match(signupdate, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(signupdate, '%Y/%m/%d')::DATE END) AS signupdate, donator
    FROM subscribers
), facts AS (
    SELECT s.mobo, s.signupdate, p.socket, p.maker
    FROM subs_t s LEFT JOIN products p ON p.model = s.mobo
    WHERE s.mobo IS NOT NULL AND s.mobo <> 'dummy'
), counts AS (
    SELECT mobo, socket, maker, count(*)::BIGINT AS count,
           count(CASE WHEN signupdate >= DATE '2026-12-15' THEN 1 END)::BIGINT AS signups
    FROM facts
    WHERE signupdate IS NOT NULL AND socket IS NOT NULL AND socket <> '' AND maker IS NOT NULL AND maker <> ''
    GROUP BY mobo, socket, maker
)
SELECT row_number() OVER (ORDER BY count DESC, mobo)::BIGINT AS rank, mobo, socket, maker, count, signups FROM counts
