SELECT * FROM sales_targets
