-- needs: daily_sales, article_master, franchise_master
WITH a AS (
    SELECT article_code, franchise_code, start_of_week, start_of_month,
           CAST(sum(actual_sales_qty) AS DECIMAL(38,8)) AS actual_sales_qty,
           CAST(sum(actual_sales_value) AS DECIMAL(38,8)) AS actual_sales_value
    FROM daily_sales GROUP BY ALL
)
SELECT f.dc_code, f.rdc_code, a.franchise_code, a.article_code, m.cat_mch3_code, m.brand, m.article_name,
       a.start_of_week, CASE WHEN a.start_of_week < a.start_of_month THEN a.start_of_month ELSE a.start_of_week END AS start_of_week_sync,
       a.start_of_month, a.actual_sales_qty, a.actual_sales_value,
       coalesce(CAST(a.actual_sales_value AS DOUBLE) / nullif(CAST(a.actual_sales_qty AS DOUBLE), 0), 0.0) AS avg_price
FROM a LEFT JOIN article_master m USING (article_code) LEFT JOIN franchise_master f USING (franchise_code)
