-- needs: daily_sales, article_master
SELECT m.cat_mch3_code, CAST(sum(d.actual_sales_qty) AS DECIMAL(38,8)) AS actual_sales_qty,
       CAST(sum(d.actual_sales_value) AS DECIMAL(38,8)) AS actual_sales_value, d.start_of_month
FROM daily_sales d JOIN article_master m USING (article_code)
WHERE d.start_of_month BETWEEN DATE '2022-01-01' AND DATE '2024-07-01'
GROUP BY m.cat_mch3_code, d.start_of_month
