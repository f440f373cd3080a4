SELECT CAST(date_trunc('month', update_date) AS DATE) AS month,
       CAST(sum(CASE WHEN coalesce(trim(process_number_put), '') = '' THEN 0 ELSE try_cast(trim(process_number_put) AS BIGINT) END) AS BIGINT) AS rows,
       round(avg(try_cast(trim(process_time) AS INTEGER)), 2) AS mean_seconds,
       count(*) AS runs
FROM task_log WHERE split_part(process_type, '|', 1) = 'foreground' GROUP BY 1
