-- Target batches: one value per (level, code, month, batch time), the greatest when a batch repeats a key.
SELECT target_level, trim(code) AS code, start_of_month, update_date, max(CAST(sales_target_value AS DECIMAL(24,8))) AS v
FROM sales_targets GROUP BY ALL
