-- needs: article_master, article_prices, grouping
-- Price-grouped articles (category B): the rule whose (min, max] holds the sales price; greatest group id when several.
WITH a AS (
    SELECT m.article_code, m.cat_mc_code, coalesce(p.sales_price, 0) AS sales_price
    FROM article_master m LEFT JOIN article_prices p USING (article_code) WHERE m.cat_mch3_code IN ('B')
)
SELECT a.article_code, max(g.cat_group_id) AS cat_group_id
FROM a JOIN grouping g ON g.cat_mc_code = a.cat_mc_code
WHERE g.sales_price_min IS NOT NULL AND g.sales_price_max IS NOT NULL
  AND a.sales_price > g.sales_price_min AND a.sales_price <= g.sales_price_max
GROUP BY a.article_code
