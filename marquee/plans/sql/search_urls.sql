-- The search request URL of each distinct registered name, the name percent-encoded with '+' for spaces.
SELECT DISTINCT name,
       'https://api.example.test/3/search/movie?query=' || replace(url_encode(name), '%20', '+')
       || '&language=en-US&page=1' AS url
FROM name_registry WHERE name IS NOT NULL
