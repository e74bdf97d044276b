-- Users, generated pairs and cap membership per merged-profile size.
WITH merged AS (
    SELECT p."user", e.item FROM profile_store p, UNNEST(p.interactions) AS t(e)
    WHERE e.item IS NOT NULL GROUP BY p."user", e.item
), sizes AS (SELECT "user", count(*) AS n FROM merged GROUP BY "user")
SELECT CAST(n AS INTEGER) AS n_items, count(*) AS users, CAST(count(*) * n * (n - 1) // 2 AS BIGINT) AS pairs,
       n BETWEEN 2 AND 20 AS in_sampled_cap, n BETWEEN 2 AND 100 AS in_exact_cap
FROM sizes GROUP BY n
