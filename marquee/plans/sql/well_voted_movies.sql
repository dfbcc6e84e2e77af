-- Loaded movies with at least 1000 votes.
SELECT * FROM loaded_movies WHERE vote_count >= 1000
