-- Export data lines that are dropped or scored only by the fallback rule.
WITH r AS (
    SELECT file_name, line_no,
           CASE WHEN coalesce("user", '') = '' THEN 'no_user'
                WHEN coalesce(productSku, '') = '' THEN 'no_item'
                WHEN coalesce(type, '') = '' THEN 'no_type'
                WHEN type NOT IN ('1', '2', '3') THEN 'other_type' END AS reason
    FROM interaction_exports WHERE line_no > 0
)
SELECT file_name, line_no, reason, reason = 'other_type' AS used FROM r WHERE reason IS NOT NULL
