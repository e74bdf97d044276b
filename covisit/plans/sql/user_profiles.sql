-- Nested daily profiles built from the export lines.
WITH scores AS (
    SELECT export_day AS day, "user", productSku AS item,
           sum(CASE type WHEN '1' THEN 0.5 WHEN '2' THEN 2.0 ELSE 6.0 END) AS score
    FROM interaction_exports
    WHERE line_no > 0 AND coalesce("user", '') <> '' AND coalesce(productSku, '') <> '' AND coalesce(type, '') <> ''
    GROUP BY export_day, "user", productSku
)
SELECT "user", day, list({'item': item, 'score': score} ORDER BY item) AS interactions
FROM scores GROUP BY "user", day
