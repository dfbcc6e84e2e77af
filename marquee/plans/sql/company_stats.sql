-- Per production company: most frequent name, distinct movies, their total budget.  Expects CTE typed (latest per id).
WITH e AS (
    SELECT id, d.budget AS budget, c.id AS company_id, c.name AS cname
    FROM (SELECT id, d, UNNEST(d.production_companies) AS c FROM typed WHERE d IS NOT NULL)
    WHERE c.id IS NOT NULL
), named AS (
    SELECT company_id, cname AS name FROM (
        SELECT company_id, cname, row_number() OVER (PARTITION BY company_id ORDER BY count(*) DESC, cname) AS rn
        FROM e WHERE cname IS NOT NULL GROUP BY company_id, cname
    ) WHERE rn = 1
), per_movie AS (SELECT DISTINCT company_id, id, budget FROM e)
SELECT p.company_id, n.name, count(*) AS movies, sum(coalesce(budget, 0)) AS total_budget
FROM per_movie p LEFT JOIN named n USING (company_id) GROUP BY p.company_id, n.name
