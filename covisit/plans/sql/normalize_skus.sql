-- Distinct raw SKUs with their hyphen count and base SKU.
WITH raw AS (
    SELECT DISTINCT p.prod.productSKU AS raw_sku
    FROM web_sessions s, UNNEST(s.hits) AS h(hit), UNNEST(h.hit.product) AS p(prod)
    WHERE p.prod.productSKU IS NOT NULL
)
SELECT raw_sku,
       CAST(length(raw_sku) - length(replace(raw_sku, '-', '')) AS INTEGER) AS hyphens,
       CASE WHEN length(raw_sku) - length(replace(raw_sku, '-', '')) IN (1, 3)
            THEN CASE WHEN regexp_matches(raw_sku, '-[0-9A-Z]')
                      THEN regexp_extract(raw_sku, '(?s)^(.*)-[0-9A-Z]', 1) END
            ELSE raw_sku END AS sku
FROM raw
