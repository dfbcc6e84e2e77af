-- The batch winners in the 14 gold columns, vote_count as BIGINT.
SELECT id, adult, backdrop_path, title, original_language, original_title, overview, poster_path, media_type, popularity, release_date, video, vote_average, CAST(vote_count AS BIGINT) AS vote_count FROM winners
