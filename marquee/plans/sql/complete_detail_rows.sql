-- Cleaned detail rows with no NULL or NaN in any top-level column.  Expects CTE cleaned.
SELECT * FROM cleaned
WHERE original_language IS NOT NULL AND original_title IS NOT NULL AND revenue IS NOT NULL
  AND status IS NOT NULL AND title IS NOT NULL
  AND NOT isnan(popularity) AND NOT isnan(vote_average)
