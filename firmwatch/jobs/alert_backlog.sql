-- Due subscribers and the daily runs the cap of 160 needs to reach them.
WITH models_t AS (
    SELECT id, model, maker, socket, link, biospage, heldversion, (CASE WHEN regexp_full_match(helddate, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(helddate, '%Y/%m/%d')::DATE END) AS helddate, (CASE WHEN regexp_full_match(release, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(release, '%Y/%m/%d')::DATE END) AS release
    FROM models
), products AS (
    SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY model ORDER BY id) AS rn FROM models_t) WHERE rn = 1
), subs_t AS (
    SELECT id, email, mobo, givenversion, (CASE WHEN regexp_full_match(givendate, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(givendate, '%Y/%m/%d')::DATE END) AS givendate, (CASE WHEN regexp_full_match(lastcontacted, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(lastcontacted, '%Y/%m/%d')::DATE END) AS lastcontacted,
           verified, (CASE WHEN regexp_full_match(signupdate, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(signupdate, '%Y/%m/%d')::DATE END) AS signupdate, donator
    FROM subscribers
), classified AS (
    SELECT s.*, p.id AS product_id, p.helddate AS p_helddate, p.heldversion AS p_heldversion, p.socket AS p_socket,
           p.biospage AS p_biospage,
           CASE WHEN s.id = 'dummy' THEN 'sentinel'
                WHEN p.id IS NULL THEN 'orphan'
                WHEN s.verified = false AND CAST(s.signupdate AS TIMESTAMP) < TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 50 HOUR THEN 'expired'
                WHEN p.helddate IS NOT NULL AND (s.givendate IS NULL OR s.givendate < p.helddate) THEN 'due'
                ELSE 'current' END AS status
    FROM subs_t s LEFT JOIN products p ON s.mobo = p.model
)
SELECT count(*) FILTER (WHERE status = 'due')::BIGINT AS due,
       count(*) FILTER (WHERE status = 'due' AND donator)::BIGINT AS donators_due,
       count(*) FILTER (WHERE status = 'orphan')::BIGINT AS orphans,
       count(*) FILTER (WHERE status = 'expired')::BIGINT AS expired,
       CAST(ceil(count(*) FILTER (WHERE status = 'due') / 160.0) AS BIGINT) AS days_to_clear
FROM classified
