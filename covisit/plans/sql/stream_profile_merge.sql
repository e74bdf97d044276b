-- Stored profile entries plus the weights of every valid export line.
WITH stored AS (
    SELECT p."user", p.day, e.item, sum(CAST(e.score AS DOUBLE)) AS score
    FROM profile_store p, UNNEST(p.interactions) AS t(e)
    WHERE e.item IS NOT NULL
    GROUP BY p."user", p.day, e.item
), arrived AS (
    SELECT "user", export_day AS day, productSku AS item,
           sum(CASE type WHEN '1' THEN 0.5 WHEN '2' THEN 2.0 ELSE 6.0 END) AS score
    FROM interaction_exports
    WHERE line_no > 0 AND coalesce("user", '') <> '' AND coalesce(productSku, '') <> '' AND coalesce(type, '') <> ''
    GROUP BY "user", export_day, productSku
)
SELECT coalesce(s."user", a."user") AS "user", coalesce(s.day, a.day) AS day, coalesce(s.item, a.item) AS item,
       coalesce(s.score, 0.0) + coalesce(a.score, 0.0) AS score
FROM stored s FULL OUTER JOIN arrived a ON s."user" = a."user" AND s.day = a.day AND s.item = a.item
