-- Each job call resolved into the run it starts, or rejected.
WITH c AS (
    SELECT *, CAST(called_at AT TIME ZONE 'UTC' AS DATE) AS called_day,
           CASE WHEN regexp_matches(date_param, '^[0-9]{8}$') THEN CAST(try_strptime(date_param, '%Y%m%d') AS DATE) END AS parsed
    FROM job_calls
), v AS (
    SELECT *,
           CASE WHEN route = '/run_job/export/' THEN
                    CASE WHEN date_param IS NULL OR date_param = '' THEN called_day - 1 ELSE parsed END END AS export_day,
           CASE WHEN route = '/run_job/export/' THEN
                    (CASE WHEN date_param IS NULL OR date_param = '' THEN called_day - 1 ELSE parsed END) IS NOT NULL
                WHEN route = '/run_job/train/' THEN
                    coalesce(algorithm IN ('dimsum', 'naive', 'df_naive'), false)
                    AND days_init IS NOT NULL AND days_end IS NOT NULL AND days_init >= days_end
                ELSE false END AS valid
    FROM c
)
SELECT call_id,
       CASE route WHEN '/run_job/export/' THEN 'extract' WHEN '/run_job/train/' THEN 'train' END AS job,
       CASE WHEN route = '/run_job/train/' THEN algorithm END AS algorithm,
       valid,
       CASE WHEN route = '/run_job/export/' AND valid THEN export_day END AS run_day,
       CASE WHEN route = '/run_job/train/' AND valid THEN called_day - days_init END AS window_start,
       CASE WHEN route = '/run_job/train/' AND valid THEN called_day - days_end END AS window_end,
       CASE WHEN route = '/run_job/train/' THEN coalesce(force = 'yes', false) END AS force,
       CASE WHEN route = '/run_job/train/' THEN threshold IS NULL OR threshold <= 1e-6 END AS exact
FROM v
