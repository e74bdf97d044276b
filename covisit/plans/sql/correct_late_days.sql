-- Scores of every day with late or retried export files, each exported line counted once, next to the stored ones.
WITH files AS (
    SELECT DISTINCT file_name, export_day, ends_with(file_name, '-retry.csv.gz') AS retry,
           date_diff('day', export_day, CAST(timezone('UTC', loaded_at) AS DATE)) > 1 AS late
    FROM interaction_exports
), lines AS (
    SELECT * FROM interaction_exports
    WHERE export_day IN (SELECT export_day FROM files WHERE retry OR late)
      AND file_name NOT IN (SELECT replace(file_name, '-retry.csv.gz', '.csv.gz') FROM files WHERE retry)
      AND line_no > 0 AND "user" <> '' AND productSku <> '' AND type <> ''
), stored AS (
    SELECT p."user", p.day, e.item, max(CAST(e.score AS DOUBLE)) AS stored_score
    FROM profile_store p, UNNEST(p.interactions) AS t(e) GROUP BY ALL
), scores AS (
    SELECT "user", export_day AS day, productSku AS item, sum(CASE type WHEN '1' THEN 0.5 WHEN '2' THEN 2.0 ELSE 6.0 END) AS score
    FROM lines GROUP BY ALL
)
SELECT "user", day, item, score, stored_score FROM scores LEFT JOIN stored USING ("user", day, item)
