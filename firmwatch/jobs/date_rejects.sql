-- Stored date text that is not a valid YYYY/M/D date.
WITH cells AS (
    SELECT 'models' AS table_name, id, 'helddate' AS column_name, helddate AS value FROM models
    UNION ALL SELECT 'models', id, 'release', release FROM models
    UNION ALL SELECT 'subscribers', id, 'givendate', givendate FROM subscribers
    UNION ALL SELECT 'subscribers', id, 'lastcontacted', lastcontacted FROM subscribers
    UNION ALL SELECT 'subscribers', id, 'signupdate', signupdate FROM subscribers
)
SELECT table_name, id, column_name, value FROM cells WHERE value IS NOT NULL AND (CASE WHEN regexp_full_match(value, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(value, '%Y/%m/%d')::DATE END) IS NULL
