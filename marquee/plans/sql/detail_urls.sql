-- The details request URL of each registered id.
SELECT DISTINCT id, 'https://api.example.test/3/movie/' || CAST(id AS VARCHAR) AS url
FROM id_registry WHERE id IS NOT NULL
