-- Distinct (movie, genre) pairs of the batch winners that loaded_movie_genres lacks.
SELECT DISTINCT p.movie_id, p.genre_id
FROM (SELECT id AS movie_id, CAST(g AS INTEGER) AS genre_id
      FROM (SELECT id, UNNEST(genre_ids) AS g FROM winners) WHERE g IS NOT NULL) p
WHERE NOT EXISTS (SELECT 1 FROM loaded_movie_genres l
                  WHERE l.movie_id = p.movie_id AND l.genre_id = p.genre_id)
