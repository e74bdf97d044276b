-- Merged profiles of users with 2 to 20 distinct items.
WITH merged AS (
    SELECT p."user", e.item, sum(CAST(e.score AS DOUBLE)) AS score
    FROM profile_store p, UNNEST(p.interactions) AS t(e)
    WHERE e.item IS NOT NULL
    GROUP BY p."user", e.item
), sizes AS (
    SELECT "user", CAST(count(*) AS INTEGER) AS n_items FROM merged GROUP BY "user"
)
SELECT m."user", m.item, m.score, s.n_items
FROM merged m JOIN sizes s USING ("user")
WHERE s.n_items BETWEEN 2 AND 20
