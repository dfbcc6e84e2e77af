-- Silver rows of release month 2023-06.
SELECT * FROM silver WHERE release_year = 2023 AND release_month = 6
