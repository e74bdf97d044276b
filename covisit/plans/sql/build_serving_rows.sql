-- Capped best-first serving rows from the latest matrix files.
WITH rows AS (SELECT * FROM similarity_files WHERE starts_with(file_name, 'neighbors/2024-03-31/')),
el AS (
    SELECT r.item, e.item AS neighbor, CAST(e.similarity AS DOUBLE) AS similarity
    FROM rows r, UNNEST(r.similarity_items) AS t(e)
), ranked AS (
    SELECT item, CAST(row_number() OVER (PARTITION BY item ORDER BY similarity DESC, neighbor ASC NULLS FIRST) AS INTEGER) AS rank,
           neighbor, similarity
    FROM el
), top AS (
    SELECT item, list(neighbor ORDER BY rank) AS items, list(similarity ORDER BY rank) AS scores
    FROM ranked WHERE rank <= 20 GROUP BY item
), entries AS (
    SELECT i.item, coalesce(t.items, CAST([] AS VARCHAR[])) AS items, coalesce(t.scores, CAST([] AS DOUBLE[])) AS scores
    FROM (SELECT DISTINCT item FROM rows) i LEFT JOIN top t USING (item)
)
SELECT item, items, scores FROM entries
