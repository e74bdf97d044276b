-- Every shard name, the day it holds and its row count.
SELECT table_suffix,
       CASE WHEN regexp_matches(regexp_extract(table_suffix, '_([^_]*)$', 1), '^[0-9]{8}$')
            THEN CAST(try_strptime(regexp_extract(table_suffix, '_([^_]*)$', 1), '%Y%m%d') AS DATE) END AS day,
       count(*) AS sessions
FROM web_sessions GROUP BY table_suffix
