-- Subscribers by signup month with verification state, donators and orphans.
WITH subs_t AS (
    SELECT id, email, mobo, givenversion, (CASE WHEN regexp_full_match(givendate, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(givendate, '%Y/%m/%d')::DATE END) AS givendate, (CASE WHEN regexp_full_match(lastcontacted, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(lastcontacted, '%Y/%m/%d')::DATE END) AS lastcontacted,
           verified, (CASE WHEN regexp_full_match(signupdate, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(signupdate, '%Y/%m/%d')::DATE END) AS signupdate, donator
    FROM subscribers
)
SELECT CAST(date_trunc('month', signupdate) AS DATE) AS cohort, count(*)::BIGINT AS subscribers,
       count(*) FILTER (WHERE verified = true)::BIGINT AS verified_true,
       count(*) FILTER (WHERE verified = false)::BIGINT AS verified_false,
       count(*) FILTER (WHERE verified IS NULL)::BIGINT AS verified_null,
       count(*) FILTER (WHERE donator = true)::BIGINT AS donators,
       count(*) FILTER (WHERE id <> 'dummy' AND (mobo IS NULL OR mobo NOT IN (SELECT model FROM models)))::BIGINT AS orphans
FROM subs_t GROUP BY 1
