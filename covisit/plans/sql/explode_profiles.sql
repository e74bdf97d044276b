-- Stored profiles unnested to one row per user, day and item.
SELECT p."user", p.day, e.item, CAST(e.score AS DOUBLE) AS score
FROM profile_store p, UNNEST(p.interactions) AS t(e)
WHERE e.item IS NOT NULL
