-- Per id, the latest parseable 200 response: fetch time, request id, votes and popularity.
SELECT id, fetched_at, request_id,
       json_transform(body, '{"vote_count": "BIGINT", "popularity": "DOUBLE"}').vote_count AS vote_count,
       json_transform(body, '{"vote_count": "BIGINT", "popularity": "DOUBLE"}').popularity AS popularity
FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, request_id DESC) AS rn
    FROM detail_responses
    WHERE status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)
) WHERE rn = 1
