-- Each user's days merged: summed score and day count per item.
SELECT p."user", e.item, sum(CAST(e.score AS DOUBLE)) AS score, CAST(count(*) AS INTEGER) AS days
FROM profile_store p, UNNEST(p.interactions) AS t(e)
WHERE e.item IS NOT NULL
GROUP BY p."user", e.item
