-- Counted feed results with a non-empty title.  Expects CTE results.
SELECT title, id FROM results WHERE title IS NOT NULL AND title <> ''
