-- One known product per name: the snapshot row (largest id per name) beats the stored row (smallest id).
WITH snap AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY model ORDER BY id DESC) AS rn FROM catalog_snapshot
    ) WHERE rn = 1
), stored AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY model ORDER BY id ASC) AS rn FROM models
    ) WHERE rn = 1
)
SELECT id, model, maker, socket, link, biospage, heldversion, helddate, release FROM snap
UNION ALL
SELECT id, model, maker, socket, link, biospage, heldversion, helddate, release FROM stored
WHERE model NOT IN (SELECT model FROM snap)
