-- Latest answer per lookup; the body only when it is a 200.  Expects a CTE named lookups.
SELECT crawl_date, query, status, CASE WHEN status = 200 THEN body END AS body FROM lookups
