-- Emails held by two or more subscriber ids.
SELECT email, count(*)::BIGINT AS n, list_sort(list(id)) AS ids
FROM subscribers WHERE email IS NOT NULL GROUP BY email HAVING count(*) >= 2
