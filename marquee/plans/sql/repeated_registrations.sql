-- (name, year) pairs registered more than once.
SELECT name, year, count(*) AS times,
       CAST(min(try_strptime(execution_date, '%d-%m-%Y')) AS DATE) AS first_date,
       CAST(max(try_strptime(execution_date, '%d-%m-%Y')) AS DATE) AS last_date
FROM name_registry GROUP BY name, year HAVING count(*) > 1
