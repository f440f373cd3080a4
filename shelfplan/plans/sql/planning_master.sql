-- needs: article_master, article_prices, best_vendor, price_groups, size_groups
SELECT m.*, coalesce(p.sales_price, 0) AS sales_price, coalesce(v.purchase_price, 0) AS purchase_price,
       coalesce(v.lead_time, 0) AS lead_time, g.cat_group_id
FROM article_master m LEFT JOIN article_prices p USING (article_code) LEFT JOIN best_vendor v USING (article_code)
LEFT JOIN (SELECT article_code, max(cat_group_id) AS cat_group_id FROM (
    SELECT * FROM price_groups UNION ALL SELECT * FROM size_groups) GROUP BY 1) g USING (article_code)
