-- Sorted distinct genre names of each loaded movie.  Expects CTE dictionary.
SELECT movie_id, coalesce(list_sort(list_distinct(list(d.name))), []) AS genres
FROM loaded_movie_genres m LEFT JOIN dictionary d USING (genre_id)
GROUP BY movie_id
