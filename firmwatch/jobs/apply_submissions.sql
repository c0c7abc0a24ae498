-- Outcome per email of its accepted submissions: created, switched or ignored.
WITH models_t AS (
    SELECT id, model, maker, socket, link, biospage, heldversion, (CASE WHEN regexp_full_match(helddate, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(helddate, '%Y/%m/%d')::DATE END) AS helddate, (CASE WHEN regexp_full_match(release, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(release, '%Y/%m/%d')::DATE END) AS release
    FROM models
), products AS (
    SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY model ORDER BY id) AS rn FROM models_t) WHERE rn = 1
), subs_t AS (
    SELECT id, email, mobo, givenversion, (CASE WHEN regexp_full_match(givendate, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(givendate, '%Y/%m/%d')::DATE END) AS givendate, (CASE WHEN regexp_full_match(lastcontacted, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(lastcontacted, '%Y/%m/%d')::DATE END) AS lastcontacted,
           verified, (CASE WHEN regexp_full_match(signupdate, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(signupdate, '%Y/%m/%d')::DATE END) AS signupdate, donator
    FROM subscribers
), ok AS (
    SELECT * FROM (SELECT DISTINCT * FROM requests)
    WHERE action = 'submit' AND NOT (honeypot IS NOT NULL AND honeypot <> '')
      AND email IS NOT NULL AND email <> '' AND selected_mobo IS NOT NULL AND selected_mobo <> ''
      AND regexp_full_match(email, '[^\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}@]+@[^\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}@]+\.[^\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}@]+')
), per_email AS (
    SELECT email, arg_min(selected_mobo, (ts, request_id)) AS first_mobo, arg_max(selected_mobo, (ts, request_id)) AS last_mobo
    FROM ok GROUP BY email
), stored AS (
    SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY email ORDER BY id) AS rn FROM subs_t WHERE email IS NOT NULL) WHERE rn = 1
), joined AS (
    SELECT e.email, s.id, s.verified, s.mobo AS smobo, s.givenversion AS sversion, s.givendate AS sdate,
           CASE WHEN s.id IS NULL THEN 'created' WHEN s.verified = true THEN 'switched' ELSE 'ignored' END AS outcome,
           e.first_mobo, e.last_mobo
    FROM per_email e LEFT JOIN stored s ON s.email = e.email
)
SELECT j.email, j.id, j.outcome,
       CASE j.outcome WHEN 'created' THEN j.first_mobo WHEN 'switched' THEN j.last_mobo ELSE j.smobo END AS mobo,
       CASE WHEN j.outcome = 'switched' THEN j.smobo END AS previous_mobo,
       CASE j.outcome WHEN 'created' THEN pf.heldversion WHEN 'switched' THEN pl.heldversion ELSE j.sversion END AS givenversion,
       CASE j.outcome WHEN 'created' THEN pf.helddate ELSE j.sdate END AS givendate
FROM joined j
LEFT JOIN products pf ON pf.model = j.first_mobo
LEFT JOIN products pl ON pl.model = j.last_mobo
