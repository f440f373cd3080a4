-- Newest grouping rule per category group, one row per map key.
WITH g AS (
    SELECT *, try_cast(nullif(trim(create_date), '') AS DATE) AS _c, try_cast(nullif(trim(update_date), '') AS DATE) AS _u
    FROM grouping_extract
), mx AS (SELECT cat_mch1_code, cat_mc_code, group_id, max(_c) AS mc, max(_u) AS mu FROM g GROUP BY ALL),
kept AS (
    SELECT g.* FROM g JOIN mx USING (cat_mch1_code, cat_mc_code, group_id)
    WHERE g._c = mx.mc AND g._u = mx.mu
      AND nullif(trim(g.group_id), '') IS NOT NULL AND nullif(trim(g.cat_mch1_code), '') IS NOT NULL
      AND nullif(trim(g.cat_mc_code), '') IS NOT NULL AND nullif(trim(g.update_date), '') IS NOT NULL
      AND NOT (coalesce(trim(g.sales_price_min) = 'ยกเลิก', false) AND coalesce(trim(g.sales_price_max) = 'ยกเลิก', false))
), rows AS (
    SELECT coalesce(cat_mc_code, '') || '|' || coalesce(upper(nullif(trim(attribute_ztile_size), '')),
               coalesce(sales_price_min, '') || '|' || coalesce(sales_price_max, '')) AS table_map_key,
           coalesce(cat_mch3_code, '') || '-GP-' || coalesce(group_id, '') AS cat_group_id,
           cat_mch3_code, cat_mc_code, upper(nullif(trim(attribute_ztile_size), '')) AS tile_size,
           try_cast(nullif(trim(sales_price_min), '') AS DECIMAL(24,8)) AS sales_price_min,
           try_cast(nullif(trim(sales_price_max), '') AS DECIMAL(24,8)) AS sales_price_max,
           _u AS update_date
    FROM kept
)
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY table_map_key ORDER BY update_date DESC NULLS LAST,
        cat_group_id DESC NULLS LAST, cat_mch3_code DESC NULLS LAST, cat_mc_code DESC NULLS LAST,
        tile_size DESC NULLS LAST, sales_price_min DESC NULLS LAST, sales_price_max DESC NULLS LAST) AS rn FROM rows
) WHERE rn = 1
