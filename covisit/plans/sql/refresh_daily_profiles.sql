-- Profiles of the 30-day window after the incremental refresh.
WITH days AS (
    SELECT CAST(d AS DATE) AS day FROM range(TIMESTAMP '2024-03-01', TIMESTAMP '2024-03-31', INTERVAL 1 DAY) AS t(d)
), kept_rows AS (
    SELECT p."user", p.day, e.item, CAST(e.score AS DOUBLE) AS score, 'kept' AS origin
    FROM profile_store p, UNNEST(p.interactions) AS t(e)
    WHERE p.day IN (SELECT day FROM days) AND e.item IS NOT NULL
), built_rows AS (
    SELECT "user", export_day AS day, productSku AS item,
           sum(CASE type WHEN '1' THEN 0.5 WHEN '2' THEN 2.0 ELSE 6.0 END) AS score, 'built' AS origin
    FROM interaction_exports
    WHERE line_no > 0 AND coalesce("user", '') <> '' AND coalesce(productSku, '') <> '' AND coalesce(type, '') <> ''
      AND export_day IN (SELECT day FROM days) AND export_day NOT IN (SELECT DISTINCT day FROM profile_store)
    GROUP BY "user", export_day, productSku
), refreshed AS (SELECT * FROM kept_rows UNION ALL SELECT * FROM built_rows)
SELECT "user", day, item, score, origin FROM refreshed
