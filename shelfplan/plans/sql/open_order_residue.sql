-- needs: sales_orders, billing_lines
SELECT o.franchise_code, o.article_code, o.sales_order_id, o.data_date, o.sales_order_qty, o.sales_order_value
FROM sales_orders o
WHERE NOT EXISTS (
    SELECT 1 FROM billing_lines b
    WHERE NOT b.blank_article AND NOT b.blank_shop AND NOT b.blank_order AND b.qty >= 0 AND b.value >= 0
      AND b.data_date <= DATE '2024-07-01'
      AND b.sales_order_id = o.sales_order_id AND b.franchise_code = o.franchise_code AND b.article_code = o.article_code)
