-- Genre pairs from details that gold lacks, with the day they came and the day their movie was in gold.
-- Expects a CTE named raw_bronze (answered lookups shaped like bronze).
WITH bodies AS (
    SELECT id, fetched_at, json_transform(body, '{"genres": [{"id": "BIGINT"}]}').genres AS genres
    FROM detail_responses
    WHERE status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)
), pairs AS (
    SELECT id AS movie_id, CAST(g.id AS INTEGER) AS genre_id, min(CAST(fetched_at AS DATE)) AS arrived
    FROM (SELECT id, fetched_at, UNNEST(genres) AS g FROM bodies) WHERE g.id IS NOT NULL GROUP BY ALL
), results AS (
    SELECT crawl_date, UNNEST(movie_results) AS m FROM search_bronze
    UNION ALL SELECT crawl_date, UNNEST(movie_results) AS m FROM raw_bronze
), entered AS (
    SELECT m.id AS id, min(crawl_date) AS day FROM results
    WHERE m.title IS NOT NULL AND m.release_date IS NOT NULL AND coalesce(length(m.original_language), 0) <= 10
    GROUP BY m.id
)
SELECT movie_id, genre_id, arrived,
       CASE WHEN movie_id IN (SELECT id FROM loaded_movies) THEN arrived
            WHEN e.day IS NOT NULL THEN greatest(arrived, e.day) END AS loaded_on
FROM pairs LEFT JOIN entered e ON e.id = movie_id
WHERE NOT EXISTS (SELECT 1 FROM loaded_movie_genres l WHERE l.movie_id = pairs.movie_id AND l.genre_id = pairs.genre_id)
