-- Per (name, year): earliest registration date and the smallest doc id registered that date.
WITH r AS (SELECT *, CAST(try_strptime(execution_date, '%d-%m-%Y') AS DATE) AS d FROM name_registry)
SELECT name, year, min(d) AS first_date,
       min(doc_id) FILTER (WHERE d IS NOT DISTINCT FROM (SELECT min(d) FROM r r2
                                                           WHERE r2.name IS NOT DISTINCT FROM r.name
                                                             AND r2.year IS NOT DISTINCT FROM r.year)) AS doc_id
FROM r GROUP BY name, year
