-- Typed interaction rows of the export lines.
SELECT file_name, line_no, "user", productSku AS item,
       CAST(CASE type WHEN '1' THEN 1 WHEN '2' THEN 2 ELSE 3 END AS INTEGER) AS action, export_day AS day
FROM interaction_exports
WHERE line_no > 0 AND coalesce("user", '') <> '' AND coalesce(productSku, '') <> '' AND coalesce(type, '') <> ''
