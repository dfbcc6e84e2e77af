-- Distinct movies per genre over the loaded pairs plus the day's new winner pairs.
WITH new_pairs AS (
    SELECT DISTINCT id AS movie_id, CAST(g AS INTEGER) AS genre_id
    FROM (SELECT id, UNNEST(genre_ids) AS g FROM winners) WHERE g IS NOT NULL
)
SELECT genre_id, count(DISTINCT movie_id) AS movies
FROM (SELECT movie_id, genre_id FROM loaded_movie_genres UNION ALL SELECT * FROM new_pairs)
GROUP BY genre_id
