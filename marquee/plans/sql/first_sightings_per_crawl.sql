-- Per bronze crawl date: distinct result ids, and those not seen on an earlier date.
WITH ids AS (
    SELECT DISTINCT crawl_date, m.id AS id FROM (SELECT crawl_date, UNNEST(movie_results) AS m FROM search_bronze)
    WHERE m.id IS NOT NULL
), firsts AS (SELECT id, min(crawl_date) AS crawl_date FROM ids GROUP BY id)
SELECT d.crawl_date,
       (SELECT count(*) FROM ids i WHERE i.crawl_date = d.crawl_date) AS movies,
       (SELECT count(*) FROM firsts f WHERE f.crawl_date = d.crawl_date) AS new_movies
FROM (SELECT DISTINCT crawl_date FROM search_bronze) d
