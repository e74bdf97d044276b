-- Serving entries the latest matrix files do not cover.
SELECT item, updated_at, CAST(len(items) AS INTEGER) AS n_items
FROM serving_store
WHERE item NOT IN (SELECT item FROM similarity_files WHERE starts_with(file_name, 'neighbors/2024-03-31/'))
