-- needs: abc_pairs_shop, franchise_master
WITH t AS (
    SELECT p.article_code, f.dc_code, p.group_key, sum(p.value) AS value, sum(p.qty) AS qty, sum(p.orders) AS orders,
           sum(p.pv) AS pv, count(DISTINCT (f.rdc_code, p.franchise_code)) AS n_units
    FROM abc_pairs_shop p JOIN franchise_master f USING (franchise_code)
    GROUP BY ALL HAVING sum(p.pv) > 0
), c AS (
    SELECT *,
        CASE WHEN sum(value) OVER (PARTITION BY dc_code, group_key) <> 0
             THEN CAST(sum(value) OVER (PARTITION BY dc_code, group_key ORDER BY value DESC) AS DOUBLE)
                  / CAST(sum(value) OVER (PARTITION BY dc_code, group_key) AS DOUBLE) ELSE 1.0 END AS cv,
        CASE WHEN sum(qty) OVER (PARTITION BY dc_code, group_key) <> 0
             THEN CAST(sum(qty) OVER (PARTITION BY dc_code, group_key ORDER BY qty DESC) AS DOUBLE)
                  / CAST(sum(qty) OVER (PARTITION BY dc_code, group_key) AS DOUBLE) ELSE 1.0 END AS cq,
        CASE WHEN sum(orders) OVER (PARTITION BY dc_code, group_key) <> 0
             THEN CAST(sum(orders) OVER (PARTITION BY dc_code, group_key ORDER BY orders DESC) AS DOUBLE)
                  / CAST(sum(orders) OVER (PARTITION BY dc_code, group_key) AS DOUBLE) ELSE 1.0 END AS co
    FROM t
), p AS (
    SELECT *,
        coalesce(lag(cv) OVER (PARTITION BY dc_code, group_key ORDER BY cv, article_code), 0) AS pv_,
        coalesce(lag(cq) OVER (PARTITION BY dc_code, group_key ORDER BY cq, article_code), 0) AS pq_,
        coalesce(lag(co) OVER (PARTITION BY dc_code, group_key ORDER BY co, article_code), 0) AS po_
    FROM c
)
SELECT article_code, dc_code, DATE '2024-06-01' AS start_of_month,
       CAST(value AS DECIMAL(38,8)) AS actual_sales_value, CAST(qty AS DECIMAL(38,8)) AS actual_sales_qty,
       n_units AS distinct_pairs,
       CASE WHEN pv_ <= 0.5 THEN 'A' WHEN pv_ <= 0.8 THEN 'B' ELSE 'C' END AS class_by_value,
       CASE WHEN pq_ <= 0.5 THEN 'A' WHEN pq_ <= 0.8 THEN 'B' ELSE 'C' END AS class_by_qty,
       CASE WHEN po_ <= 0.5 THEN 'A' WHEN po_ <= 0.8 THEN 'B' ELSE 'C' END AS class_by_order
FROM p
