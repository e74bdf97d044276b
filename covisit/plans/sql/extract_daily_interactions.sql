-- Interactions of the 2024-03-30 shards (daily and intraday), SKUs cleaned.
SELECT s.fullvisitorid AS "user",
       CASE WHEN length(p.prod.productSKU) - length(replace(p.prod.productSKU, '-', '')) IN (1, 3)
                 THEN CASE WHEN regexp_matches(p.prod.productSKU, '-[0-9A-Z]')
                           THEN regexp_extract(p.prod.productSKU, '(?s)^(.*)-[0-9A-Z]', 1) END
                 ELSE p.prod.productSKU END AS productSku,
       CAST(CASE h.hit.ecommerceAction.action_type WHEN '2' THEN 1 WHEN '3' THEN 2 ELSE 3 END AS INTEGER) AS type
FROM web_sessions s, UNNEST(s.hits) AS h(hit), UNNEST(h.hit.product) AS p(prod)
WHERE ends_with(s.table_suffix, '_20240330') AND h.hit.ecommerceAction.action_type IN ('2', '3', '6')
