-- One landed record per row of the id registry enlarged by the feed's titled ids (NULL ids
-- skipped): its latest response or NULLs.  Expects CTEs latest and titled.
SELECT r.id, l.status, l.fetched_at, l.body
FROM (SELECT id FROM id_registry UNION ALL SELECT id FROM titled) r
LEFT JOIN latest l ON r.id = l.id
WHERE r.id IS NOT NULL
