-- needs: billing_lines
SELECT article_code, franchise_code, data_date, CAST(sum(qty) AS DECIMAL(38,8)) AS actual_sales_qty,
       CAST(sum(value) AS DECIMAL(38,8)) AS actual_sales_value
FROM billing_lines
WHERE NOT blank_article AND NOT blank_shop AND qty >= 0 AND value >= 0 AND data_date IS NOT NULL
GROUP BY ALL
