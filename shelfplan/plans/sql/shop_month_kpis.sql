-- needs: billing_lines, article_master
SELECT franchise_code, CAST(date_trunc('month', data_date) AS DATE) AS start_of_month,
       CAST(sum(value) AS DECIMAL(38,8)) AS actual_sales_value, CAST(sum(qty) AS DECIMAL(38,8)) AS actual_sales_qty,
       count(DISTINCT article_code) AS articles, count(DISTINCT billing_no) AS bills
FROM billing_lines
WHERE NOT blank_article AND NOT blank_shop AND qty >= 0 AND value >= 0
  AND data_date BETWEEN DATE '2022-01-01' AND DATE '2024-07-01'
  AND article_code IN (SELECT article_code FROM article_master)
GROUP BY ALL
