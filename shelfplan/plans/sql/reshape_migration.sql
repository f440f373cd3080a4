SELECT trim(code) AS code, target_level, start_of_month,
       CAST(round(sales_target_value, 6) AS DECIMAL(20,6)) AS sales_target_value, CAST(update_date AS DATE) AS update_date
FROM sales_targets
