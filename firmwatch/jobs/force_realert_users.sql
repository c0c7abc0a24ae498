-- Admin reset of the most subscribed product's subscribers.
WITH target AS (
    SELECT mobo FROM subscribers WHERE mobo IS NOT NULL AND mobo <> 'dummy'
    GROUP BY mobo ORDER BY count(*) DESC, mobo LIMIT 1
)
SELECT id, email, mobo,
       CASE WHEN mobo = (SELECT mobo FROM target) THEN '1.0.0' ELSE givenversion END AS givenversion,
       CASE WHEN mobo = (SELECT mobo FROM target) THEN '2000/1/14' ELSE givendate END AS givendate,
       lastcontacted, verified, signupdate, donator,
       coalesce(mobo = (SELECT mobo FROM target), false) AS matched
FROM subscribers
