-- All item pairs of every kept user (2 to 20 items) with the score product.
WITH merged AS (
    SELECT p."user", e.item, sum(CAST(e.score AS DOUBLE)) AS score
    FROM profile_store p, UNNEST(p.interactions) AS t(e)
    WHERE e.item IS NOT NULL
    GROUP BY p."user", e.item
), kept AS (
    SELECT * FROM merged
    WHERE "user" IN (SELECT "user" FROM merged GROUP BY "user" HAVING count(*) BETWEEN 2 AND 20)
)
SELECT a."user", a.item AS item_a, b.item AS item_b, a.score * b.score AS product
FROM kept a JOIN kept b ON a."user" = b."user" AND a.item < b.item
