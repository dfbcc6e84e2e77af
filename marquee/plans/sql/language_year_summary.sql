-- Loaded movies per (original_language, release year): rows, votes, mean rating of voted movies.
SELECT original_language, CAST(year(release_date) AS INTEGER) AS release_year, count(*) AS movies,
       CAST(sum(coalesce(vote_count, 0)) AS BIGINT) AS votes,
       avg(vote_average) FILTER (WHERE vote_count > 0 AND vote_average IS NOT NULL) AS avg_vote
FROM loaded_movies GROUP BY ALL
