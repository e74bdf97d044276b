-- One row per product of every view, basket or purchase hit.
SELECT s.session_id, s.fullvisitorid, s.table_suffix, h.hit.hit_number AS hit_number,
       p.prod.productSKU AS raw_sku,
       CAST(CASE h.hit.ecommerceAction.action_type WHEN '2' THEN 1 WHEN '3' THEN 2 ELSE 3 END AS INTEGER) AS action
FROM web_sessions s, UNNEST(s.hits) AS h(hit), UNNEST(h.hit.product) AS p(prod)
WHERE h.hit.ecommerceAction.action_type IN ('2', '3', '6')
