-- Cleaned current details with their fetch time.  Expects CTEs cleaned and candidates (one row per id).
SELECT c.id, k.fetched_at, c.* EXCLUDE (id) FROM cleaned c JOIN candidates k ON c.id = k.id
