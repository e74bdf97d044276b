-- DIMSUM sampling parameters at threshold 0.1 over users with 2 to 20 items.
WITH merged AS (
    SELECT p."user", e.item, sum(CAST(e.score AS DOUBLE)) AS score
    FROM profile_store p, UNNEST(p.interactions) AS t(e)
    WHERE e.item IS NOT NULL
    GROUP BY p."user", e.item
), kept AS (
    SELECT * FROM merged
    WHERE "user" IN (SELECT "user" FROM merged GROUP BY "user" HAVING count(*) BETWEEN 2 AND 20)
)
, norms AS (SELECT item, sqrt(sum(score * score)) AS norm FROM kept GROUP BY item),
g AS (SELECT sqrt(10.0 * ln(CAST(count(*) AS DOUBLE)) / 0.1) AS gamma FROM norms)
SELECT n.item, n.norm, g.gamma, g.gamma / n.norm AS p, least(g.gamma, n.norm) AS q FROM norms n, g
