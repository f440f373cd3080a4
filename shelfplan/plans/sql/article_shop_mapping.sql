-- needs: daily_sales, article_master
SELECT d.article_code, d.franchise_code, m.cat_mch3_code, m.brand, max(d.data_date) AS last_sales_date
FROM daily_sales d LEFT JOIN article_master m USING (article_code)
WHERE d.data_date >= DATE '2024-07-01' - INTERVAL 5 WEEK AND d.data_date < DATE '2024-07-01'
GROUP BY d.article_code, d.franchise_code, m.cat_mch3_code, m.brand
