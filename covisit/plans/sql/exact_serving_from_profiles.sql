-- Serving rows straight from exact cosine: top 20 neighbours per item.
WITH merged AS (
    SELECT p."user", e.item, sum(CAST(e.score AS DOUBLE)) AS score
    FROM profile_store p, UNNEST(p.interactions) AS t(e)
    WHERE e.item IS NOT NULL
    GROUP BY p."user", e.item
), kept AS (
    SELECT * FROM merged
    WHERE "user" IN (SELECT "user" FROM merged GROUP BY "user" HAVING count(*) BETWEEN 2 AND 100)
)
, norms AS (SELECT item, sqrt(sum(score * score)) AS norm FROM kept GROUP BY item),
dots AS (
    SELECT a.item AS item_a, b.item AS item_b, sum(a.score * b.score) AS dot
    FROM kept a JOIN kept b ON a."user" = b."user" AND a.item < b.item GROUP BY a.item, b.item
), sims AS (
    SELECT d.item_a, d.item_b, d.dot / (na.norm * nb.norm) AS similarity
    FROM dots d JOIN norms na ON na.item = d.item_a JOIN norms nb ON nb.item = d.item_b
), edges AS (
    SELECT item_a AS item, item_b AS neighbor, similarity FROM sims
    UNION ALL SELECT item_b, item_a, similarity FROM sims
)
, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY item ORDER BY round(similarity, 12) DESC, neighbor ASC) AS rk FROM edges
)
SELECT item, list(neighbor ORDER BY rk) AS items, list(similarity ORDER BY rk) AS scores
FROM ranked WHERE rk <= 20 GROUP BY item
