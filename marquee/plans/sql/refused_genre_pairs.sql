-- Winner genre pairs the bridge load refuses: movie in neither loaded_movies nor the accepted
-- winners, or pair already in loaded_movie_genres.  Expects CTE winners.
WITH pairs AS (
    SELECT DISTINCT id AS movie_id, CAST(g AS INTEGER) AS genre_id
    FROM (SELECT id, UNNEST(genre_ids) AS g FROM winners) WHERE g IS NOT NULL
), movies AS (
    SELECT id FROM loaded_movies UNION SELECT id FROM winners
)
SELECT p.movie_id, p.genre_id,
       CASE WHEN p.movie_id NOT IN (SELECT id FROM movies) THEN 'orphan_movie'
            ELSE 'already_loaded' END AS reason
FROM pairs p
WHERE p.movie_id NOT IN (SELECT id FROM movies)
   OR EXISTS (SELECT 1 FROM loaded_movie_genres l WHERE l.movie_id = p.movie_id AND l.genre_id = p.genre_id)
