-- Rows and distinct (name, year) pairs per registration date.
SELECT CAST(try_strptime(execution_date, '%d-%m-%Y') AS DATE) AS registration_date,
       count(*) AS "rows", count(DISTINCT {'n': name, 'y': year}) AS distinct_names
FROM name_registry GROUP BY 1
