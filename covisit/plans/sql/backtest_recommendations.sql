-- Item neighbours and best sellers, learned up to 2024-03-23 and measured on the week after.
WITH lines AS (
    SELECT "user", productSku AS item, export_day AS day, CASE type WHEN '1' THEN 0.5 WHEN '2' THEN 2.0 ELSE 6.0 END AS weight
    FROM interaction_exports WHERE line_no > 0 AND "user" <> '' AND productSku <> '' AND type <> ''
), scores AS (
    SELECT "user", item, sum(weight) AS score FROM lines WHERE day <= DATE '2024-03-23' GROUP BY ALL
), kept AS (
    SELECT * FROM scores WHERE "user" IN (SELECT "user" FROM scores GROUP BY "user" HAVING count(*) BETWEEN 2 AND 100)
), relevant AS (
    SELECT DISTINCT "user", item FROM lines WHERE day > DATE '2024-03-23' AND "user" IN (SELECT "user" FROM kept)
), norms AS (SELECT item, sqrt(sum(score * score)) AS norm FROM kept GROUP BY item),
sims AS (
    SELECT a.item, b.item AS neighbor, sum(a.score * b.score) / (any_value(x.norm) * any_value(y.norm)) AS similarity
    FROM kept a JOIN kept b ON a."user" = b."user" AND a.item <> b.item JOIN norms x ON x.item = a.item JOIN norms y ON y.item = b.item
    GROUP BY a.item, b.item
), model AS (
    SELECT * FROM sims QUALIFY row_number() OVER (PARTITION BY item ORDER BY round(similarity, 11) DESC, neighbor) <= 20
), near AS (
    SELECT "user", neighbor AS item, sum(score * similarity) AS score FROM kept JOIN model USING (item) GROUP BY "user", neighbor
    QUALIFY row_number() OVER (PARTITION BY "user" ORDER BY round(sum(score * similarity), 8) DESC, neighbor) <= 10
), best AS (SELECT item FROM kept GROUP BY item ORDER BY sum(score) DESC, item LIMIT 10),
given AS (
    SELECT 'neighbors' AS method, "user", item FROM near WHERE "user" IN (SELECT "user" FROM relevant)
    UNION ALL SELECT 'popular', "user", item FROM (SELECT DISTINCT "user" FROM relevant), best
), counts AS (
    SELECT m.method, (SELECT count(DISTINCT "user") FROM relevant) AS users, (SELECT count(*) FROM relevant) AS relevant,
           count(g.item) AS recommended, count(r.item) AS hits, count(DISTINCT r."user") AS hit_users
    FROM (VALUES ('neighbors'), ('popular')) m(method)
    LEFT JOIN given g ON g.method = m.method LEFT JOIN relevant r ON r."user" = g."user" AND r.item = g.item
    GROUP BY m.method
)
SELECT *, hits / nullif(recommended, 0) AS precision, hits / nullif(relevant, 0) AS recall FROM counts
