-- Every listed neighbour of every matrix file row.
SELECT r.item, e.item AS neighbor, CAST(e.similarity AS DOUBLE) AS similarity, r.file_name
FROM similarity_files r, UNNEST(r.similarity_items) AS t(e)
