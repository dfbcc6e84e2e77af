-- Distinct (movie, genre) pairs from every silver row.
SELECT DISTINCT id AS movie_id, g AS genre_id
FROM (SELECT id, UNNEST(genre_ids) AS g FROM silver) WHERE g IS NOT NULL
