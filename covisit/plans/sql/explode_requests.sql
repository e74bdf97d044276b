-- One row per non-empty request token and its list.
WITH lists AS (
    SELECT request_id, 'browsed' AS action, string_split(browsed, ',') AS l FROM reco_requests WHERE browsed IS NOT NULL
    UNION ALL SELECT request_id, 'basket', string_split(basket, ',') FROM reco_requests WHERE basket IS NOT NULL
    UNION ALL SELECT request_id, 'purchased', string_split(purchased, ',') FROM reco_requests WHERE purchased IS NOT NULL
), pieces AS (
    SELECT request_id, action, unnest(l) AS item, CAST(unnest(range(1, len(l) + 1)) AS INTEGER) AS position FROM lists
), tokens AS (SELECT request_id, action, position, item FROM pieces WHERE item <> '')
, weights AS (
    SELECT request_id, item,
           sum(CASE action WHEN 'browsed' THEN 0.5 WHEN 'basket' THEN 2.0 ELSE 6.0 END) AS weight
    FROM tokens GROUP BY request_id, item
)
SELECT request_id, action, position, item FROM tokens
