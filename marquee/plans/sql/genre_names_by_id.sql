-- Per genre id the most frequent name and the number of distinct names.  Expects CTE typed over the 200 rows.
WITH e AS (
    SELECT CAST(g.id AS INTEGER) AS genre_id, g.name AS gname
    FROM (SELECT UNNEST(d.genres) AS g FROM typed WHERE d IS NOT NULL) WHERE g.id IS NOT NULL
), counts AS (
    SELECT genre_id, gname, count(*) AS n FROM e WHERE gname IS NOT NULL GROUP BY ALL
), best AS (
    SELECT genre_id, gname AS name FROM (
        SELECT *, row_number() OVER (PARTITION BY genre_id ORDER BY n DESC, gname) AS rn FROM counts
    ) WHERE rn = 1
)
SELECT genre_id, b.name, count(DISTINCT gname) AS names
FROM e LEFT JOIN best b USING (genre_id) GROUP BY genre_id, b.name
