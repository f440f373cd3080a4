-- needs: article_target_category_shop, article_master
SELECT coalesce(m.cat_mch1_code, '') || '|' || coalesce(m.brand, '') AS cat_mch1_code_brand,
       CAST(month(a.start_of_month) AS INTEGER) AS month, CAST(year(a.start_of_month) AS INTEGER) AS year,
       sum(a.sales_target_value) AS target_value
FROM article_target_category_shop a JOIN article_master m USING (article_code)
GROUP BY ALL
