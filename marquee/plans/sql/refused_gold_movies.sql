-- Every silver occurrence except one copy of each accepted winner, with the reason it was refused.
WITH occ AS (
    SELECT *, row_number() OVER (PARTITION BY id, adult, backdrop_path, title, original_language, original_title, overview, poster_path, media_type, popularity, release_date, video, vote_average, vote_count, genre_ids ORDER BY id) AS k FROM silver
), accepted AS (
    SELECT * FROM winners WHERE id NOT IN (SELECT id FROM loaded_movies)
)
SELECT id, adult, backdrop_path, title, original_language, original_title, overview, poster_path, media_type, popularity, release_date, video, vote_average, CAST(vote_count AS BIGINT) AS vote_count,
       CASE WHEN length(original_language) > 10 THEN 'language_too_long'
            WHEN id IN (SELECT id FROM loaded_movies) THEN 'already_loaded'
            ELSE 'duplicate_in_batch' END AS reason
FROM occ o
WHERE NOT (o.k = 1 AND EXISTS (
    SELECT 1 FROM accepted a
    WHERE a.id = o.id AND a.adult IS NOT DISTINCT FROM o.adult
      AND a.backdrop_path IS NOT DISTINCT FROM o.backdrop_path AND a.title IS NOT DISTINCT FROM o.title
      AND a.original_language IS NOT DISTINCT FROM o.original_language
      AND a.original_title IS NOT DISTINCT FROM o.original_title AND a.overview IS NOT DISTINCT FROM o.overview
      AND a.poster_path IS NOT DISTINCT FROM o.poster_path AND a.media_type IS NOT DISTINCT FROM o.media_type
      AND a.popularity IS NOT DISTINCT FROM o.popularity AND a.release_date IS NOT DISTINCT FROM o.release_date
      AND a.video IS NOT DISTINCT FROM o.video AND a.vote_average IS NOT DISTINCT FROM o.vote_average
      AND a.vote_count IS NOT DISTINCT FROM o.vote_count AND a.genre_ids IS NOT DISTINCT FROM o.genre_ids))
