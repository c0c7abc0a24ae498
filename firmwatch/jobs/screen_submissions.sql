-- Verdict of every submit request: spam, missing, invalid_email or ok.
SELECT request_id,
       CASE WHEN honeypot IS NOT NULL AND honeypot <> '' THEN 'spam'
            WHEN email IS NULL OR email = '' OR selected_mobo IS NULL OR selected_mobo = '' THEN 'missing'
            WHEN NOT regexp_full_match(email, '[^\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}@]+@[^\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}@]+\.[^\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}@]+') THEN 'invalid_email'
            ELSE 'ok' END AS verdict
FROM (SELECT DISTINCT * FROM requests) WHERE action = 'submit'
