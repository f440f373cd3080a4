-- needs: daily_sales, planning_master, match_billing_to_orders
-- Article-shop sums over 2024-04 .. 2024-06 for eligible articles, with their ABC group.
WITH w AS (
    SELECT article_code, franchise_code, sum(actual_sales_value) AS value, sum(actual_sales_qty) AS qty,
           sum(CAST(actual_sales_qty AS DOUBLE) * CAST(actual_sales_qty AS DOUBLE)) AS qty2
    FROM daily_sales WHERE data_date BETWEEN DATE '2024-04-01' AND DATE '2024-06-30' GROUP BY ALL
), oc AS (
    SELECT article_code, franchise_code, sum(actual_sales_order_flag) AS orders FROM match_billing_to_orders
    WHERE data_date BETWEEN DATE '2024-04-01' AND DATE '2024-06-30' GROUP BY ALL
)
SELECT w.*, CAST(coalesce(oc.orders, 0) AS BIGINT) AS orders, coalesce(pm.cat_group_id, pm.cat_mch3_code) AS group_key,
       pm.purchase_price, pm.lead_time AS article_lead_time,
       CAST(w.qty AS DOUBLE) * CAST(pm.purchase_price AS DOUBLE) AS pv
FROM w JOIN planning_master pm USING (article_code) LEFT JOIN oc USING (article_code, franchise_code)
WHERE pm.sales_price > 0.01 AND pm.purchase_price > 0.01 AND lower(pm.bss_item_flag) = 'standard'
  AND lower(pm.bss_item_status) IN ('ready', 'out of stock')
  AND CAST(w.qty AS DOUBLE) * CAST(pm.purchase_price AS DOUBLE) > 0
