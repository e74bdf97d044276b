-- Valid export lines with their action weight.
SELECT file_name, line_no, "user", productSku AS item, export_day AS day,
       CASE type WHEN '1' THEN 0.5 WHEN '2' THEN 2.0 ELSE 6.0 END AS weight
FROM interaction_exports
WHERE line_no > 0 AND coalesce("user", '') <> '' AND coalesce(productSku, '') <> '' AND coalesce(type, '') <> ''
