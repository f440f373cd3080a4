-- needs: daily_sales, article_master
SELECT coalesce(m.cat_mch1_code, '') || '|' || coalesce(m.brand, '') AS cat_mch1_code_brand,
       CAST(month(d.start_of_month) AS INTEGER) AS month, CAST(year(d.start_of_month) AS INTEGER) AS year,
       CAST(sum(d.actual_sales_value) AS DOUBLE) AS actual_value
FROM daily_sales d JOIN article_master m USING (article_code)
GROUP BY ALL
