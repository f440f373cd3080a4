-- needs: article_master, grouping
-- Size-grouped articles (category C): the rule of the upper-cased tile size; greatest group id when several.
SELECT m.article_code, max(g.cat_group_id) AS cat_group_id
FROM article_master m JOIN grouping g ON g.cat_mc_code = m.cat_mc_code
 AND coalesce(upper(trim(m.tile_size)), '') = coalesce(g.tile_size, '')
WHERE m.cat_mch3_code IN ('C') AND (g.tile_size IS NOT NULL OR (g.sales_price_min IS NULL AND g.sales_price_max IS NULL))
GROUP BY m.article_code
