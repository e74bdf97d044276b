-- Scores of kept users (2 to 20 items) divided by the item norm.
WITH merged AS (
    SELECT p."user", e.item, sum(CAST(e.score AS DOUBLE)) AS score
    FROM profile_store p, UNNEST(p.interactions) AS t(e)
    WHERE e.item IS NOT NULL
    GROUP BY p."user", e.item
), kept AS (
    SELECT * FROM merged
    WHERE "user" IN (SELECT "user" FROM merged GROUP BY "user" HAVING count(*) BETWEEN 2 AND 20)
)
, norms AS (SELECT item, sqrt(sum(score * score)) AS norm FROM kept GROUP BY item)
SELECT k."user", k.item, k.score, k.score / n.norm AS scaled FROM kept k JOIN norms n USING (item)
