-- Stored profiles of 2024-03-24 .. 2024-03-30 with size and total score.
SELECT "user", day, CAST(len(interactions) AS INTEGER) AS n_items,
       coalesce(list_sum(list_transform(interactions, lambda x: coalesce(CAST(x.score AS DOUBLE), 0.0))), 0.0) AS total_score
FROM profile_store
WHERE day BETWEEN DATE '2024-03-24' AND DATE '2024-03-30'
