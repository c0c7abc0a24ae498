-- Catalog records as exported: dates re-written as unpadded YYYY/M/D text, invalid text as null.
SELECT id, model, maker, socket, link, biospage, heldversion,
       CASE WHEN (CASE WHEN regexp_full_match(helddate, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(helddate, '%Y/%m/%d')::DATE END) IS NOT NULL THEN strftime((CASE WHEN regexp_full_match(helddate, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(helddate, '%Y/%m/%d')::DATE END), '%Y/%-m/%-d') END AS helddate,
       CASE WHEN (CASE WHEN regexp_full_match(release, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(release, '%Y/%m/%d')::DATE END) IS NOT NULL THEN strftime((CASE WHEN regexp_full_match(release, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(release, '%Y/%m/%d')::DATE END), '%Y/%-m/%-d') END AS release
FROM models
