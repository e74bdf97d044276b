-- Exact cosine where each stored (user, day) profile of 2 to 20 items is a matrix row.
WITH rows AS (
    SELECT p."user", p.day, e.item, CAST(e.score AS DOUBLE) AS score
    FROM profile_store p, UNNEST(p.interactions) AS t(e)
    WHERE e.item IS NOT NULL
), kept AS (
    SELECT r.* FROM rows r
    JOIN (SELECT "user", day FROM rows GROUP BY "user", day HAVING count(*) BETWEEN 2 AND 20) k
      ON k."user" = r."user" AND k.day = r.day
), norms AS (SELECT item, sqrt(sum(score * score)) AS norm FROM kept GROUP BY item),
dots AS (
    SELECT a.item AS item_a, b.item AS item_b, sum(a.score * b.score) AS dot
    FROM kept a JOIN kept b ON a."user" = b."user" AND a.day = b.day AND a.item < b.item
    GROUP BY a.item, b.item
)
SELECT d.item_a, d.item_b, d.dot / (na.norm * nb.norm) AS similarity
FROM dots d JOIN norms na ON na.item = d.item_a JOIN norms nb ON nb.item = d.item_b
