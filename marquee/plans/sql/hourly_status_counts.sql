-- Distinct requests per hour of fetch time and status.
SELECT date_trunc('hour', fetched_at) AS window_start, status, count(*) AS responses
FROM (SELECT DISTINCT ON (request_id) * FROM detail_responses)
GROUP BY ALL
