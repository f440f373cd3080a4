-- needs: grouping, price_groups, size_groups, article_master
WITH a AS (
    SELECT m.cat_mc_code, x.cat_group_id, count(DISTINCT x.article_code) AS n
    FROM (SELECT * FROM price_groups UNION ALL SELECT * FROM size_groups) x JOIN article_master m USING (article_code)
    GROUP BY ALL
)
SELECT g.table_map_key, g.cat_group_id, g.cat_mc_code,
       CASE WHEN g.tile_size IS NULL AND g.sales_price_min IS NULL AND g.sales_price_max IS NULL THEN '' ELSE g.tile_size END AS tile_size,
       g.sales_price_min, g.sales_price_max, CAST(coalesce(a.n, 0) AS BIGINT) AS article_count
FROM grouping g LEFT JOIN a USING (cat_mc_code, cat_group_id)
