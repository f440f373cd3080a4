SELECT * FROM task_log
WHERE CAST(update_date AS DATE) >= (SELECT CAST(date_trunc('month', max(update_date)) - INTERVAL 6 MONTH AS DATE) FROM task_log)
