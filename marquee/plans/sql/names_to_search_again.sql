-- Registered names from 2024-07-01 whose lookup that day is missing or not a parseable 200.
WITH reg AS (
    SELECT DISTINCT CAST(try_strptime(execution_date, '%d-%m-%Y') AS DATE) AS registration_date, name
    FROM name_registry
), keyed AS (
    SELECT *, regexp_replace(name, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') AS q
    FROM reg WHERE registration_date >= DATE '2024-07-01'
)
SELECT k.registration_date, k.name, l.status AS last_status
FROM keyed k LEFT JOIN lookups l ON l.crawl_date = k.registration_date AND l.query = k.q
WHERE NOT coalesce(l.answered, false)
