-- Whole rows of the 2024-03-15 shards, daily and intraday.
SELECT session_id, fullvisitorid, visit_start, table_suffix, hits
FROM web_sessions
WHERE ends_with(table_suffix, '_20240315')
