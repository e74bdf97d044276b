-- Sessions stored in more than one row, and whether the copies are identical.
SELECT session_id, count(*) AS "rows", count(DISTINCT table_suffix) AS shards,
       count(DISTINCT (session_id, fullvisitorid, visit_number, visit_start, table_suffix, hits)) = 1 AS identical
FROM web_sessions
GROUP BY session_id
HAVING count(*) > 1
