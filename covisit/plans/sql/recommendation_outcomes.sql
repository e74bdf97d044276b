-- Every recommendation to a known visitor with the first view, basket add and purchase of it in the next 24 hours.
WITH asked AS (SELECT * FROM reco_requests WHERE fullvisitorid IS NOT NULL),
lists AS (
    SELECT request_id, 0.5 AS w, string_split(browsed, ',') AS l FROM asked WHERE browsed IS NOT NULL
    UNION ALL SELECT request_id, 2.0, string_split(basket, ',') FROM asked WHERE basket IS NOT NULL
    UNION ALL SELECT request_id, 6.0, string_split(purchased, ',') FROM asked WHERE purchased IS NOT NULL
), weights AS (
    SELECT request_id, item, sum(w) AS weight FROM (SELECT request_id, w, unnest(l) AS item FROM lists) WHERE item <> '' GROUP BY ALL
), cands AS (
    SELECT request_id, neighbor AS item, sum(weight * similarity) AS score
    FROM weights JOIN (SELECT item, unnest(items) AS neighbor, unnest(scores) AS similarity FROM serving_store) USING (item)
    GROUP BY ALL
), ranked AS (
    SELECT request_id, item, CAST(row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, item) AS INTEGER) AS rank FROM cands
), recommended AS (
    SELECT request_id, rank, item, fullvisitorid, received_at FROM ranked JOIN asked USING (request_id) WHERE rank <= coalesce(n, 10)
), products AS (
    SELECT s.fullvisitorid, h.hit.ecommerceAction.action_type AS code, h.hit.hit_time AS hit_time, p.prod.productSKU AS sku
    FROM web_sessions s, UNNEST(s.hits) AS h(hit), UNNEST(h.hit.product) AS p(prod)
), actions AS (
    SELECT fullvisitorid, code, hit_time,
           CASE WHEN length(sku) - length(replace(sku, '-', '')) IN (1, 3)
                THEN CASE WHEN regexp_matches(sku, '-[0-9A-Z]') THEN regexp_extract(sku, '(?s)^(.*)-[0-9A-Z]', 1) END
                ELSE sku END AS item
    FROM products
)
SELECT r.request_id, r.rank, r.item,
       min(a.hit_time) FILTER (a.code = '2') AS viewed_at,
       min(a.hit_time) FILTER (a.code = '3') AS basketed_at,
       min(a.hit_time) FILTER (a.code = '6') AS purchased_at
FROM recommended r LEFT JOIN actions a
  ON a.fullvisitorid = r.fullvisitorid AND a.item = r.item
 AND a.hit_time > r.received_at AND a.hit_time <= r.received_at + INTERVAL 24 HOUR
GROUP BY r.request_id, r.rank, r.item
