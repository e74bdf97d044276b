-- Daily user-item scores straight from the session shards.
WITH rows AS (
    SELECT s.fullvisitorid AS "user",
           CASE WHEN regexp_matches(regexp_extract(s.table_suffix, '_([^_]*)$', 1), '^[0-9]{8}$')
                THEN CAST(try_strptime(regexp_extract(s.table_suffix, '_([^_]*)$', 1), '%Y%m%d') AS DATE) END AS day,
           CASE WHEN length(p.prod.productSKU) - length(replace(p.prod.productSKU, '-', '')) IN (1, 3)
                 THEN CASE WHEN regexp_matches(p.prod.productSKU, '-[0-9A-Z]')
                           THEN regexp_extract(p.prod.productSKU, '(?s)^(.*)-[0-9A-Z]', 1) END
                 ELSE p.prod.productSKU END AS item,
           CASE h.hit.ecommerceAction.action_type WHEN '2' THEN 0.5 WHEN '3' THEN 2.0 ELSE 6.0 END AS weight
    FROM web_sessions s, UNNEST(s.hits) AS h(hit), UNNEST(h.hit.product) AS p(prod)
    WHERE h.hit.ecommerceAction.action_type IN ('2', '3', '6')
)
SELECT day, "user", item, sum(weight) AS score, count(*) AS interactions
FROM rows WHERE item IS NOT NULL AND day IS NOT NULL
GROUP BY day, "user", item
