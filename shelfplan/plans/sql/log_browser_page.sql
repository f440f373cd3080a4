WITH m AS (
    SELECT * FROM task_log
    WHERE coalesce(lower(process_name_put) LIKE '%sales%', false) OR coalesce(lower(process_message) LIKE '%sales%', false)
       OR coalesce(lower(status) LIKE '%sales%', false)
), page AS (SELECT * FROM m ORDER BY update_date DESC, process_id ASC LIMIT 10 OFFSET 10)
SELECT process_id, process_name_put, status, update_date, (SELECT count(*) FROM task_log) AS total,
       (SELECT count(*) FROM m) AS filtered
FROM page
