-- Per wanted day of 2024-03-01 .. 2024-03-30: stored rows, export lines and the refresh decision.
WITH days AS (
    SELECT CAST(d AS DATE) AS day FROM range(TIMESTAMP '2024-03-01', TIMESTAMP '2024-03-31', INTERVAL 1 DAY) AS t(d)
), stored AS (SELECT day, count(*) AS n FROM profile_store GROUP BY day),
lines AS (
    SELECT export_day AS day, count(*) AS n FROM interaction_exports
    WHERE line_no > 0 AND coalesce("user", '') <> '' AND coalesce(productSku, '') <> '' AND coalesce(type, '') <> ''
    GROUP BY export_day
)
SELECT d.day, coalesce(s.n, 0) AS stored_rows, coalesce(l.n, 0) AS export_lines,
       CASE WHEN coalesce(s.n, 0) > 0 THEN 'kept' WHEN coalesce(l.n, 0) > 0 THEN 'built' ELSE 'missing' END AS status
FROM days d LEFT JOIN stored s USING (day) LEFT JOIN lines l USING (day)
