-- Sessions with at least one view, basket or purchase hit, and how many such hits.
SELECT session_id, fullvisitorid, table_suffix, CAST(c AS INTEGER) AS commerce_hits
FROM (
    SELECT session_id, fullvisitorid, table_suffix,
           len(list_filter(hits, lambda h: h.ecommerceAction.action_type IN ('2', '3', '6'))) AS c
    FROM web_sessions
)
WHERE c > 0
