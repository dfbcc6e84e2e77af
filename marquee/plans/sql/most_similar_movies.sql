-- Per movie the ten others that share most features, by comparing all pairs.  Expects CTE cleaned (one row per id).
WITH f AS (
    SELECT DISTINCT id, kind, feature FROM (
        SELECT id, 'genre' AS kind, g.id AS feature FROM (SELECT id, UNNEST(genres) AS g FROM cleaned)
        UNION ALL
        SELECT id, 'company', c.id FROM (SELECT id, UNNEST(production_companies) AS c FROM cleaned)
        UNION ALL
        SELECT id, 'collection', TRY_CAST(belongs_to_collection['id'] AS BIGINT) FROM cleaned
    ) WHERE feature IS NOT NULL
), sizes AS (SELECT id, count(*) AS n FROM f GROUP BY id
), pairs AS (
    SELECT a.id, b.id AS similar_id, count(*) AS shared
    FROM f a JOIN f b ON a.kind = b.kind AND a.feature = b.feature AND a.id <> b.id GROUP BY a.id, b.id
), compared AS (
    SELECT p.id, p.similar_id, p.shared / (s.n + t.n - p.shared) AS similarity, c.vote_count
    FROM pairs p JOIN sizes s ON p.id = s.id JOIN sizes t ON p.similar_id = t.id JOIN cleaned c ON p.similar_id = c.id
)
SELECT id, rank, similar_id, similarity FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY similarity DESC, vote_count DESC, similar_id)::INT AS rank
    FROM compared
) WHERE rank <= 10
