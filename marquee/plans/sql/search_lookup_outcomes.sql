-- Per crawl date: lookups, answered, answered with results, failed.  Expects a CTE named lookups.
SELECT crawl_date, count(*) AS lookups,
       count(*) FILTER (WHERE answered) AS answered,
       count(*) FILTER (WHERE answered AND coalesce(json_array_length(body, '$.results'), 0) > 0) AS with_results,
       count(*) FILTER (WHERE status <> 200) AS failed
FROM lookups GROUP BY crawl_date
