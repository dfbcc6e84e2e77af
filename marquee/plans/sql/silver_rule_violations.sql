-- Each silver row with the first gold column rule it breaks.
SELECT id, adult, backdrop_path, title, original_language, original_title, overview, poster_path, media_type, popularity, release_date, video, vote_average, CAST(vote_count AS BIGINT) AS vote_count,
       CASE WHEN title IS NULL THEN 'title_null'
            WHEN length(original_language) > 10 THEN 'language_too_long' END AS violation
FROM silver
