-- What changed in the serving table from 2024-03-24 to 2024-03-31, item by item.
WITH old AS (SELECT * FROM serving_snapshots WHERE snapshot_day = DATE '2024-03-24'),
new AS (SELECT * FROM serving_snapshots WHERE snapshot_day = DATE '2024-03-31'),
old_lists AS (
    SELECT item, neighbor, max(score) AS score FROM (SELECT item, unnest(items) AS neighbor, unnest(scores) AS score FROM old) WHERE neighbor IS NOT NULL GROUP BY ALL
), new_lists AS (
    SELECT item, neighbor, max(score) AS score FROM (SELECT item, unnest(items) AS neighbor, unnest(scores) AS score FROM new) WHERE neighbor IS NOT NULL GROUP BY ALL
), pairs AS (
    SELECT coalesce(o.item, n.item) AS item, coalesce(o.neighbor, n.neighbor) AS neighbor,
           o.item IS NOT NULL AS in_old, n.item IS NOT NULL AS in_new, abs(n.score - o.score) AS score_change
    FROM old_lists o FULL JOIN new_lists n ON o.item = n.item AND o.neighbor = n.neighbor
), lists AS (
    SELECT item, count(*) FILTER (in_old) AS n_old, count(*) FILTER (in_new) AS n_new,
           list(neighbor ORDER BY neighbor) FILTER (in_new AND NOT in_old) AS entered,
           list(neighbor ORDER BY neighbor) FILTER (in_old AND NOT in_new) AS dropped, max(score_change) AS max_score_change
    FROM pairs GROUP BY item
)
SELECT item,
       CASE WHEN o.item IS NULL THEN 'added' WHEN n.item IS NULL THEN 'removed'
            WHEN o.updated_at = n.updated_at THEN 'stale' ELSE 'republished' END AS change,
       CASE WHEN o.item IS NOT NULL THEN CAST(coalesce(n_old, 0) AS INTEGER) END AS older_neighbors,
       CASE WHEN n.item IS NOT NULL THEN CAST(coalesce(n_new, 0) AS INTEGER) END AS newer_neighbors,
       coalesce(entered, CAST([] AS VARCHAR[])) AS entered, coalesce(dropped, CAST([] AS VARCHAR[])) AS dropped, max_score_change
FROM old o FULL JOIN new n USING (item) LEFT JOIN lists USING (item)
