-- The ten most popular loaded movies of each release year, ties to the smaller id.
SELECT * FROM (
    SELECT CAST(year(release_date) AS INTEGER) AS release_year,
           CAST(row_number() OVER (PARTITION BY year(release_date) ORDER BY popularity DESC, id) AS INTEGER) AS rank,
           id, title, popularity
    FROM loaded_movies WHERE release_date IS NOT NULL AND popularity IS NOT NULL
) WHERE rank <= 10
