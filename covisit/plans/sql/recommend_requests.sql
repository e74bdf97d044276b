-- Top-n recommendations of every request.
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
, model AS (
    SELECT item, unnest(items) AS neighbor, unnest(scores) AS similarity,
           CAST(unnest(range(1, len(items) + 1)) AS INTEGER) AS position
    FROM serving_store
), lookups AS (
    SELECT w.request_id, w.item, w.weight, m.position, m.neighbor, m.similarity
    FROM weights w JOIN model m ON m.item = w.item
)
, cands AS (
    SELECT l.request_id, l.neighbor AS item, sum(l.weight * l.similarity) AS score
    FROM lookups l GROUP BY l.request_id, l.neighbor
), ranked AS (
    SELECT c.request_id, CAST(row_number() OVER (PARTITION BY c.request_id ORDER BY round(c.score, 9) DESC, c.item ASC) AS INTEGER) AS rank,
           c.item, c.score, coalesce(r.n, 10) AS n
    FROM cands c JOIN reco_requests r USING (request_id)
), top AS (SELECT request_id, rank, item, score FROM ranked WHERE rank <= n)
SELECT * FROM top
