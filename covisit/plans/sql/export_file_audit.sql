-- One summary row per export file.
SELECT file_name, min(export_day) AS export_day, max(loaded_at) AS loaded_at,
       count(*) FILTER (WHERE line_no > 0) AS data_lines,
       count(*) FILTER (WHERE line_no > 0 AND (coalesce("user", '') = '' OR coalesce(productSku, '') = '' OR coalesce(type, '') = '')) AS dropped_lines,
       count(*) FILTER (WHERE line_no = 0) AS header_lines,
       CAST(max(loaded_at) AT TIME ZONE 'UTC' AS DATE) - min(export_day) > 1 AS late,
       ends_with(file_name, '-retry.csv.gz') AS retry
FROM interaction_exports GROUP BY file_name
