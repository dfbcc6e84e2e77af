-- Complete current details as gold movies that are not loaded yet, with their genres.  Expects CTE complete.
SELECT id, adult, backdrop_path, title, original_language, original_title, overview, poster_path, '' AS media_type, popularity,
       CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(release_date AS DATE) END AS release_date,
       video, vote_average, CAST(vote_count AS INTEGER) AS vote_count,
       list_sort(list_distinct([CAST(g.id AS INTEGER) FOR g IN genres IF g.id IS NOT NULL])) AS genre_ids
FROM complete WHERE length(original_language) <= 10 AND id NOT IN (SELECT id FROM loaded_movies)
