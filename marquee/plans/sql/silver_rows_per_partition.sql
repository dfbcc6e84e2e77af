-- Silver rows per (release_year, release_month), NULL dates as their own group.
SELECT release_year, release_month, count(*) AS "rows" FROM silver GROUP BY ALL
