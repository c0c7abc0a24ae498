-- Subscribers after the 2026-12-31 deliveries: reached due subscribers with a successful receipt advance.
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
), receipts AS (
    SELECT user_id,
           max(CASE WHEN ok THEN 1 ELSE 0 END) AS any_ok,
           max(CASE WHEN ok = false THEN 1 ELSE 0 END) AS any_failed
    FROM (SELECT DISTINCT * FROM deliveries)
    WHERE kind = 'update' AND CAST(timezone('UTC', ts) AS DATE) = DATE '2026-12-31'
    GROUP BY user_id
), ordered AS (
    SELECT c.*, coalesce(r.any_ok, 0) AS any_ok,
           (c.status = 'due' AND coalesce(r.any_failed, 0) = 1 AND coalesce(r.any_ok, 0) = 0) AS failed
    FROM classified c LEFT JOIN receipts r ON r.user_id = c.id WHERE c.id <> 'dummy'
), sends AS (
    SELECT *, coalesce(sum(CASE WHEN status = 'due' AND NOT failed THEN 1 ELSE 0 END)
                       OVER (ORDER BY coalesce(donator, false) DESC, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
    FROM ordered
), advanced AS (
    SELECT id, p_heldversion, p_helddate FROM sends WHERE before < 160 AND status = 'due' AND any_ok = 1
)
SELECT s.id, s.email, s.mobo,
       CASE WHEN a.id IS NOT NULL THEN a.p_heldversion ELSE s.givenversion END AS givenversion,
       CASE WHEN a.id IS NOT NULL THEN a.p_helddate ELSE s.givendate END AS givendate,
       CASE WHEN a.id IS NOT NULL THEN DATE '2027-01-01' ELSE s.lastcontacted END AS lastcontacted,
       s.verified, s.signupdate, s.donator
FROM subs_t s LEFT JOIN advanced a ON a.id = s.id
