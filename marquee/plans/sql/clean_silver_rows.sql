-- Silver rows from landed search bronze: explode, whole-row distinct, drop rows
-- without title or release date, fill by type, parse strict yyyy-MM-dd dates.
WITH exploded AS (
    SELECT UNNEST(movie_results) AS m FROM search_bronze
), flat AS (
    SELECT DISTINCT m.adult, m.backdrop_path, m.genre_ids, m.id, m.original_language,
           m.original_title, m.overview, m.popularity, m.poster_path, m.release_date,
           m.title, m.video, m.vote_average, m.vote_count, m.media_type
    FROM exploded
), kept AS (
    SELECT * FROM flat WHERE title IS NOT NULL AND release_date IS NOT NULL
), filled AS (
    SELECT adult,
           coalesce(backdrop_path, '') AS backdrop_path,
           genre_ids,
           coalesce(id, 0) AS id,
           coalesce(original_language, '') AS original_language,
           coalesce(original_title, '') AS original_title,
           coalesce(overview, '') AS overview,
           CASE WHEN popularity IS NULL OR isnan(popularity) THEN 0.0 ELSE popularity END AS popularity,
           coalesce(poster_path, '') AS poster_path,
           CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END AS release_date,
           title,
           video,
           CASE WHEN vote_average IS NULL OR isnan(vote_average) THEN 0.0 ELSE vote_average END AS vote_average,
           coalesce(vote_count, 0) AS vote_count,
           coalesce(media_type, '') AS media_type
    FROM kept
)
SELECT *, CAST(year(release_date) AS INTEGER) AS release_year,
       CAST(month(release_date) AS INTEGER) AS release_month
FROM filled
