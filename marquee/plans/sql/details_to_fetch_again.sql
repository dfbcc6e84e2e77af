-- Registered ids whose latest detail response is absent, failed or not a JSON object.  Expects CTE latest.
SELECT DISTINCT r.id, l.status AS last_status, l.fetched_at AS last_fetched_at
FROM id_registry r LEFT JOIN latest l ON r.id = l.id
WHERE r.id IS NOT NULL
  AND NOT coalesce(l.status = 200 AND (CASE WHEN json_valid(l.body) THEN json_type(l.body) = 'OBJECT' ELSE false END), false)
