-- Demand per requested product: accepted submissions, requesters, subscribers and whether it is known.
WITH ok AS (
    SELECT * FROM (SELECT DISTINCT * FROM requests)
    WHERE action = 'submit' AND NOT (honeypot IS NOT NULL AND honeypot <> '')
      AND email IS NOT NULL AND email <> '' AND selected_mobo IS NOT NULL AND selected_mobo <> ''
      AND regexp_full_match(email, '[^\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}@]+@[^\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}@]+\.[^\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}@]+')
)
SELECT selected_mobo AS mobo, count(*)::BIGINT AS requests, count(DISTINCT email)::BIGINT AS requesters,
       (SELECT count(*) FROM subscribers s WHERE s.mobo = ok.selected_mobo)::BIGINT AS subscribers,
       EXISTS (SELECT 1 FROM models m WHERE m.model = ok.selected_mobo) AS known
FROM ok GROUP BY selected_mobo
