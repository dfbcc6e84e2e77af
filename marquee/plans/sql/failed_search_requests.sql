-- Distinct failed requests with the service's message or the fallback.
SELECT DISTINCT request_id, crawl_date, query, status,
       CASE WHEN NOT coalesce(json_valid(body), false) THEN 'Unknown error'
            WHEN json_type(body) = 'OBJECT' AND json_type(body, '$.status_message') = 'VARCHAR'
            THEN json_extract_string(body, '$.status_message')
            ELSE 'Unknown error' END AS message
FROM search_responses WHERE status <> 200
