-- Per movie whose latest detail response is a parseable 200: the smallest id reachable through
-- shared production companies (itself when it lists none).  Expects CTE typed over the latest
-- response per id.
WITH RECURSIVE good AS (
    SELECT id, d FROM typed WHERE d IS NOT NULL
), listed AS (
    SELECT DISTINCT id, c.id AS company
    FROM (SELECT id, UNNEST(d.production_companies) AS c FROM good) WHERE c.id IS NOT NULL
), links AS (
    SELECT DISTINCT a.id AS src, b.id AS dst FROM listed a JOIN listed b ON a.company = b.company
), reach(src, dst) AS (
    SELECT id, id FROM good
    UNION
    SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src
)
SELECT src AS id, min(dst) AS component FROM reach GROUP BY src
