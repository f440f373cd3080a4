-- needs: billing_lines, sales_orders, article_master
WITH g AS (
    SELECT sales_order_id, franchise_code, article_code, data_date,
           CAST(sum(qty) AS DECIMAL(38,8)) AS actual_sales_qty, CAST(sum(value) AS DECIMAL(38,8)) AS actual_sales_value
    FROM billing_lines
    WHERE NOT blank_article AND NOT blank_shop AND NOT blank_order AND qty >= 0 AND value >= 0
      AND data_date BETWEEN DATE '2022-01-01' AND DATE '2024-07-01'
      AND article_code IN (SELECT article_code FROM article_master)
    GROUP BY ALL
), r AS (SELECT *, dense_rank() OVER (PARTITION BY sales_order_id, franchise_code, article_code ORDER BY data_date) AS rk FROM g),
o AS (SELECT sales_order_id, franchise_code, article_code, max(data_date) AS order_date FROM sales_orders GROUP BY ALL)
SELECT r.sales_order_id, r.franchise_code, r.article_code, r.data_date, r.actual_sales_qty, r.actual_sales_value,
       CAST(CASE WHEN r.rk = 1 AND o.order_date IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS actual_sales_order_flag,
       CASE WHEN r.rk = 1 THEN o.order_date END AS actual_sales_order_date
FROM r LEFT JOIN o USING (sales_order_id, franchise_code, article_code)
