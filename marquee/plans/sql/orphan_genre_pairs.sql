-- Silver genre pairs whose movie is not in loaded_movies.
SELECT movie_id, genre_id FROM (
    SELECT DISTINCT id AS movie_id, g AS genre_id
    FROM (SELECT id, UNNEST(genre_ids) AS g FROM silver) WHERE g IS NOT NULL
) WHERE movie_id NOT IN (SELECT id FROM loaded_movies)
