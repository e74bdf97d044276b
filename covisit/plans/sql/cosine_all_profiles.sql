-- Exact cosine over the merged profiles of all users with two items or more.
WITH entries AS (
    SELECT p."user", e.item, CAST(e.score AS DOUBLE) AS score
    FROM profile_store p, UNNEST(p.interactions) AS t(e)
    WHERE e.item IS NOT NULL AND e.score > 0
), merged AS (
    SELECT "user", item, sum(score) AS score FROM entries GROUP BY "user", item
), kept AS (
    SELECT * FROM merged
    WHERE "user" IN (SELECT "user" FROM merged GROUP BY "user" HAVING count(*) >= 2)
), norms AS (
    SELECT item, sqrt(sum(score * score)) AS norm FROM kept GROUP BY item
), dots AS (
    SELECT a.item AS item_a, b.item AS item_b, sum(a.score * b.score) AS dot
    FROM kept a JOIN kept b ON a."user" = b."user" AND a.item < b.item
    GROUP BY a.item, b.item
)
SELECT d.item_a, d.item_b, d.dot / (na.norm * nb.norm) AS similarity
FROM dots d JOIN norms na ON na.item = d.item_a JOIN norms nb ON nb.item = d.item_b
