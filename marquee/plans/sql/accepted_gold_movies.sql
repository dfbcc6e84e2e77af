-- Winners whose id is not yet in loaded_movies, vote_count as INT.
SELECT id, adult, backdrop_path, title, original_language, original_title, overview, poster_path, media_type, popularity, release_date, video, vote_average, CAST(vote_count AS INTEGER) AS vote_count
FROM winners WHERE id NOT IN (SELECT id FROM loaded_movies)
