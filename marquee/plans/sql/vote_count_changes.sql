-- Per movie, crawl dates whose daily max vote count differs from the previous crawl date that saw it.
WITH daily AS (
    SELECT m.id AS id, crawl_date, max(m.vote_count) AS vote_count
    FROM (SELECT crawl_date, UNNEST(movie_results) AS m FROM search_bronze)
    WHERE m.id IS NOT NULL AND m.vote_count IS NOT NULL GROUP BY ALL
), h AS (
    SELECT id, crawl_date, lag(crawl_date) OVER w AS prev_crawl_date, lag(vote_count) OVER w AS prev_vote_count,
           vote_count
    FROM daily WINDOW w AS (PARTITION BY id ORDER BY crawl_date)
)
SELECT * FROM h WHERE prev_crawl_date IS NOT NULL AND vote_count <> prev_vote_count
