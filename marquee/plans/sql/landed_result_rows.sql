-- One row per landed search result with crawl date, name and 1-based position.
SELECT crawl_date, name, CAST(pos AS INTEGER) AS position, m.*
FROM (SELECT crawl_date, name, UNNEST(movie_results) AS m,
             UNNEST(generate_series(1, len(movie_results))) AS pos
      FROM search_bronze WHERE len(movie_results) > 0)
