-- Non-sentinel subscribers whose product name is not in the catalog.
SELECT id, mobo, 'Motherboard not found' AS error FROM subscribers s
WHERE id <> 'dummy' AND (mobo IS NULL OR NOT EXISTS (SELECT 1 FROM models m WHERE m.model = s.mobo))
