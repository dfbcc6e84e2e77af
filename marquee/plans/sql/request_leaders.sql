-- The 20 most requested ids with their share of distinct requests.
WITH r AS (SELECT DISTINCT request_id, id FROM detail_responses),
c AS (SELECT id, count(*) AS requests FROM r GROUP BY id)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, id) AS INTEGER) AS rank, id, requests,
       requests / (SELECT count(*) FROM r) AS share
FROM c ORDER BY requests DESC, id LIMIT 20
