-- Confirm tokens and unsubscribe emails resolved to stored subscribers.
WITH once AS (SELECT DISTINCT * FROM requests), ids AS (
    SELECT DISTINCT identifier FROM (
        SELECT token AS identifier FROM once WHERE action = 'confirm'
        UNION ALL SELECT email FROM once WHERE action = 'unsubscribe'
    ) WHERE identifier IS NOT NULL AND identifier <> ''
)
SELECT i.identifier, s.id, s.email, s.mobo, s.verified
FROM ids i JOIN subscribers s ON (CASE WHEN contains(i.identifier, '@') THEN s.email ELSE s.id END) = i.identifier
