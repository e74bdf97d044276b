-- The five best neighbours of everything that each user bought.
WITH edges AS (
    SELECT r.item, e.item AS neighbor, CAST(e.similarity AS DOUBLE) AS similarity
    FROM similarity_files r, UNNEST(r.similarity_items) AS t(e) WHERE starts_with(file_name, 'neighbors/2024-03-31/')
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY item ORDER BY similarity DESC, neighbor ASC NULLS FIRST) AS INTEGER) AS rank FROM edges
)
SELECT b."user", b.item, r.rank, r.neighbor, r.similarity
FROM (SELECT DISTINCT "user", productSku AS item FROM extracted_interactions WHERE type = 3) b JOIN ranked r ON r.item = b.item AND r.rank <= 5
