-- needs: article_target_category_shop, article_master, franchise_master
SELECT a.article_code, a.franchise_code, f.dc_code, f.rdc_code, m.cat_mch3_code, m.brand, a.start_of_week,
       CASE WHEN a.start_of_week < a.start_of_month THEN a.start_of_month ELSE a.start_of_week END AS start_of_week_sync,
       a.start_of_month, a.sales_target_value
FROM article_target_category_shop a LEFT JOIN article_master m USING (article_code)
LEFT JOIN franchise_master f USING (franchise_code)
