-- Loaded movies whose vote count or popularity differs from the latest crawl.  Expects CTE latest_versions.
SELECT m.id, m.vote_count AS loaded_vote_count, l.vote_count AS latest_vote_count,
       m.popularity AS loaded_popularity, l.popularity AS latest_popularity, l.crawl_date
FROM loaded_movies m JOIN latest_versions l ON m.id = l.id
WHERE (l.vote_count IS NOT NULL AND l.vote_count IS DISTINCT FROM m.vote_count)
   OR (l.popularity IS NOT NULL AND l.popularity IS DISTINCT FROM m.popularity)
