-- Top 10 per stored user: merged profile scores as weights against the serving table.
WITH merged AS (
    SELECT p."user", e.item, sum(CAST(e.score AS DOUBLE)) AS score
    FROM profile_store p, UNNEST(p.interactions) AS t(e)
    WHERE e.item IS NOT NULL
    GROUP BY p."user", e.item
), model AS (
    SELECT item, unnest(items) AS neighbor, unnest(scores) AS similarity FROM serving_store
), cands AS (
    SELECT m."user", d.neighbor AS item, sum(m.score * d.similarity) AS score
    FROM merged m JOIN model d ON d.item = m.item GROUP BY m."user", d.neighbor
), top AS (
    SELECT "user", CAST(row_number() OVER (PARTITION BY "user" ORDER BY round(score, 9) DESC, item ASC) AS INTEGER) AS rank,
           item, score
    FROM cands
)
SELECT "user", rank, item, score FROM top WHERE rank <= 10
