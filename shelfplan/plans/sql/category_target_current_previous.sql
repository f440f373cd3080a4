-- needs: target_batches
WITH b AS (SELECT *, max(update_date) OVER (PARTITION BY code, start_of_month) AS last_ts
           FROM target_batches WHERE target_level = 'mch3')
SELECT code AS cat_mch3_code, start_of_month,
       CAST(arg_max(v, update_date) FILTER (WHERE v IS NOT NULL AND v <> 0) AS DECIMAL(24,8)) AS current_target,
       CAST(arg_max(v, update_date) FILTER (WHERE v IS NOT NULL AND v <> 0 AND update_date < last_ts) AS DECIMAL(24,8)) AS previous_target,
       max(update_date) AS update_date
FROM b GROUP BY code, start_of_month
