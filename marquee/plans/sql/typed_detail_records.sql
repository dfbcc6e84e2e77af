-- Every 200 response typed, no defaults.  Expects CTE typed over candidates = the 200 rows.
SELECT request_id, id, d.adult, d.backdrop_path, d.belongs_to_collection, d.budget, d.genres, d.homepage, d.imdb_id, d.origin_country, d.original_language, d.original_title, d.overview, d.popularity, d.poster_path, d.production_companies, d.release_date, d.revenue, d.runtime, d.spoken_languages, d.status, d.tagline, d.title, d.video, d.vote_average, d.vote_count FROM typed
