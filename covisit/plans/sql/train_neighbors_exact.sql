-- Exact neighbours (both directions) over refreshed profiles merged per user, 2 to 100 items.
WITH days AS (
    SELECT CAST(d AS DATE) AS day FROM range(TIMESTAMP '2024-03-01', TIMESTAMP '2024-03-31', INTERVAL 1 DAY) AS t(d)
), kept_rows AS (
    SELECT p."user", p.day, e.item, CAST(e.score AS DOUBLE) AS score, 'kept' AS origin
    FROM profile_store p, UNNEST(p.interactions) AS t(e)
    WHERE p.day IN (SELECT day FROM days) AND e.item IS NOT NULL
), built_rows AS (
    SELECT "user", export_day AS day, productSku AS item,
           sum(CASE type WHEN '1' THEN 0.5 WHEN '2' THEN 2.0 ELSE 6.0 END) AS score, 'built' AS origin
    FROM interaction_exports
    WHERE line_no > 0 AND coalesce("user", '') <> '' AND coalesce(productSku, '') <> '' AND coalesce(type, '') <> ''
      AND export_day IN (SELECT day FROM days) AND export_day NOT IN (SELECT DISTINCT day FROM profile_store)
    GROUP BY "user", export_day, productSku
), refreshed AS (SELECT * FROM kept_rows UNION ALL SELECT * FROM built_rows)
, merged AS (SELECT "user", item, sum(score) AS score FROM refreshed GROUP BY "user", item),
kept AS (
    SELECT * FROM merged
    WHERE "user" IN (SELECT "user" FROM merged GROUP BY "user" HAVING count(*) BETWEEN 2 AND 100)
), norms AS (SELECT item, sqrt(sum(score * score)) AS norm FROM kept GROUP BY item),
dots AS (
    SELECT a.item AS item_a, b.item AS item_b, sum(a.score * b.score) AS dot
    FROM kept a JOIN kept b ON a."user" = b."user" AND a.item < b.item GROUP BY a.item, b.item
), sims AS (
    SELECT d.item_a, d.item_b, d.dot / (na.norm * nb.norm) AS similarity
    FROM dots d JOIN norms na ON na.item = d.item_a JOIN norms nb ON nb.item = d.item_b
)
SELECT item_a AS item, item_b AS neighbor, similarity FROM sims
UNION ALL SELECT item_b, item_a, similarity FROM sims
