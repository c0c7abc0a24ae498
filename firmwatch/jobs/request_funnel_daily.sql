-- Requests per UTC day by action, with accepted submissions and matches against stored subscribers.
WITH once AS (SELECT DISTINCT * FROM requests)
SELECT CAST(timezone('UTC', ts) AS DATE) AS day,
       count(*) FILTER (WHERE action = 'submit')::BIGINT AS submits,
       count(*) FILTER (WHERE action = 'submit' AND NOT (honeypot IS NOT NULL AND honeypot <> '')
             AND email IS NOT NULL AND email <> '' AND selected_mobo IS NOT NULL AND selected_mobo <> ''
             AND regexp_full_match(email, '[^\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}@]+@[^\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}@]+\.[^\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}@]+'))::BIGINT AS submits_ok,
       count(*) FILTER (WHERE action = 'confirm')::BIGINT AS confirms,
       count(*) FILTER (WHERE action = 'confirm' AND token IN (SELECT id FROM subscribers))::BIGINT AS confirms_known,
       count(*) FILTER (WHERE action = 'unsubscribe')::BIGINT AS unsubscribes,
       count(*) FILTER (WHERE action = 'unsubscribe' AND email IN (SELECT email FROM subscribers WHERE email IS NOT NULL))::BIGINT AS unsubscribes_known
FROM once GROUP BY 1
