-- needs: billing_lines, article_master
-- Daily sales per known article and shop over 2022-01-01 .. 2024-07-01.
SELECT article_code, franchise_code, data_date,
       CAST(sum(qty) AS DECIMAL(38,8)) AS actual_sales_qty,
       CAST(sum(value) AS DECIMAL(38,8)) AS actual_sales_value,
       coalesce(CAST(sum(value) AS DOUBLE) / nullif(CAST(sum(qty) AS DOUBLE), 0), 0.0) AS actual_sales_price,
       CAST(day(data_date) AS INTEGER) AS day,
       CAST(date_trunc('week', data_date) AS DATE) AS start_of_week,
       CAST(date_trunc('month', data_date) AS DATE) AS start_of_month
FROM billing_lines
WHERE NOT blank_article AND NOT blank_shop AND qty >= 0 AND value >= 0
  AND data_date BETWEEN DATE '2022-01-01' AND DATE '2024-07-01'
  AND article_code IN (SELECT article_code FROM article_master)
GROUP BY article_code, franchise_code, data_date
