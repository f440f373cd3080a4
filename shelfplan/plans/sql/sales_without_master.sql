-- needs: billing_lines, article_master
SELECT article_code, soff_raw AS franchise_code, data_date,
       CAST(sum(qty) AS DECIMAL(38,8)) AS actual_sales_qty,
       CAST(sum(value) AS DECIMAL(38,8)) AS actual_sales_value,
       coalesce(CAST(sum(value) AS DOUBLE) / nullif(CAST(sum(qty) AS DOUBLE), 0), 0.0) AS actual_sales_price,
       CAST(date_trunc('month', data_date) AS DATE) AS start_of_month
FROM billing_lines
WHERE NOT blank_article AND data_date BETWEEN DATE '2022-01-01' AND DATE '2024-07-01'
  AND article_code NOT IN (SELECT article_code FROM article_master)
GROUP BY article_code, soff_raw, data_date
