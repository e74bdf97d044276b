-- Export calls: day parameter checked and reformatted.
SELECT call_id, date_param,
       CASE WHEN regexp_matches(date_param, '^[0-9]{8}$')
            THEN strftime(try_strptime(date_param, '%Y%m%d'), '%Y-%m-%d') END AS day_key,
       CASE WHEN date_param IS NULL OR date_param = '' THEN 'default'
            WHEN regexp_matches(date_param, '^[0-9]{8}$') AND try_strptime(date_param, '%Y%m%d') IS NOT NULL THEN 'ok'
            ELSE 'invalid' END AS status
FROM job_calls
WHERE route = '/run_job/export/'
