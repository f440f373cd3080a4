-- needs: order_lines, article_master
SELECT franchise_code, article_code, sales_order_id, data_date,
       CAST(sum(qty) AS DECIMAL(38,8)) AS sales_order_qty, CAST(sum(value) AS DECIMAL(38,8)) AS sales_order_value
FROM order_lines WHERE article_code IN (SELECT article_code FROM article_master)
GROUP BY franchise_code, article_code, sales_order_id, data_date
