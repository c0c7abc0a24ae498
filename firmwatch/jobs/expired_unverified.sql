-- Unverified subscribers whose 50-hour confirmation window from their signup day has passed.
WITH subs_t AS (
    SELECT id, email, mobo, givenversion, (CASE WHEN regexp_full_match(givendate, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(givendate, '%Y/%m/%d')::DATE END) AS givendate, (CASE WHEN regexp_full_match(lastcontacted, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(lastcontacted, '%Y/%m/%d')::DATE END) AS lastcontacted,
           verified, (CASE WHEN regexp_full_match(signupdate, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(signupdate, '%Y/%m/%d')::DATE END) AS signupdate, donator
    FROM subscribers
)
SELECT id, email, signupdate FROM subs_t
WHERE verified = false AND CAST(signupdate AS TIMESTAMP) < TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 50 HOUR
