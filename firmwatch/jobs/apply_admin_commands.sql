-- Records that maintenance commands found, in time order until each record's deletion.
WITH commands AS (
    SELECT DISTINCT command_id, ts, command, target FROM admin_commands WHERE target <> ''
), found AS (
    SELECT 'subscribers' AS table_name, s.id, c.command, c.ts, c.command_id
    FROM commands c JOIN subscribers s ON c.target = CASE WHEN contains(c.target, '@') THEN s.email ELSE s.id END
    WHERE c.command IN ('reset_version', 'reset_date', 'verify_user', 'make_donator')
       OR (c.command = 'delete_user' AND s.id <> 'dummy')
    UNION ALL
    SELECT 'models', m.id, c.command, c.ts, c.command_id
    FROM commands c JOIN models m ON c.target = m.id
    WHERE c.command IN ('reset_held_version', 'delete_model')
), ordered AS (
    SELECT *, count(*) FILTER (command IN ('delete_user', 'delete_model')) OVER (
        PARTITION BY table_name, id ORDER BY ts, command_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gone
    FROM found
), outcome AS (
    SELECT table_name, id, count(*) AS commands, bool_or(command IN ('delete_user', 'delete_model')) AS deleted,
           bool_or(command = 'reset_version') AS v, bool_or(command = 'reset_date') AS d,
           bool_or(command = 'verify_user') AS ok, bool_or(command = 'make_donator') AS don
    FROM ordered WHERE gone = 0 GROUP BY ALL
)
SELECT o.table_name, o.id, o.commands, o.deleted,
       CASE WHEN NOT o.deleted THEN CASE WHEN o.v THEN '1.0.0' ELSE s.givenversion END END AS givenversion,
       CASE WHEN NOT o.deleted THEN CASE WHEN o.d THEN '2000/1/14' ELSE s.givendate END END AS givendate,
       CASE WHEN NOT o.deleted THEN CASE WHEN o.ok THEN true ELSE s.verified END END AS verified,
       CASE WHEN NOT o.deleted THEN CASE WHEN o.don THEN true ELSE s.donator END END AS donator
FROM outcome o LEFT JOIN subscribers s ON o.table_name = 'subscribers' AND s.id = o.id
