-- loaded_movies upserted with the batch winners.
SELECT id, adult, backdrop_path, title, original_language, original_title, overview, poster_path, media_type, popularity, release_date, video, vote_average, CAST(vote_count AS INTEGER) AS vote_count FROM winners
UNION ALL
SELECT * FROM loaded_movies WHERE id NOT IN (SELECT id FROM winners)
