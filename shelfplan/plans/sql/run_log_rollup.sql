SELECT process_name_put, CAST(try_cast(trim(split_part(run_date_put, ',', 1)) AS DATE) AS DATE) AS period,
       CAST(sum(CASE WHEN coalesce(trim(process_number_put), '') = '' THEN 0 ELSE try_cast(trim(process_number_put) AS BIGINT) END) AS BIGINT) AS rows,
       round(avg(try_cast(trim(process_time) AS INTEGER)), 2) AS mean_seconds,
       count(*) AS runs
FROM task_log GROUP BY 1, 2
