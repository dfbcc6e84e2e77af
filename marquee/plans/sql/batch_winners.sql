-- Per movie id, the winning silver row among rows whose original_language has
-- at most 10 characters: highest vote_count, then popularity, then smallest
-- remaining gold columns (NULL first).  Expects a view or CTE named silver.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY vote_count DESC, popularity DESC, adult ASC NULLS FIRST, backdrop_path ASC NULLS FIRST, title ASC NULLS FIRST, original_language ASC NULLS FIRST, original_title ASC NULLS FIRST, overview ASC NULLS FIRST, poster_path ASC NULLS FIRST, media_type ASC NULLS FIRST, release_date ASC NULLS FIRST, video ASC NULLS FIRST, vote_average ASC NULLS FIRST, genre_ids ASC NULLS FIRST) AS rn
    FROM silver
    WHERE original_language IS NULL OR length(original_language) <= 10
) WHERE rn = 1
