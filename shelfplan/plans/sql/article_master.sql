-- Article master: newest structure version per trimmed article, category filter, one row per cleaned code.
WITH src AS (
    SELECT *, trim(article) AS _article,
           try_cast(nullif(trim(create_on), '') AS DATE) AS _co,
           try_cast(nullif(trim(update_date), '') AS DATE) AS _ud
    FROM article_extract
    WHERE nullif(trim(article), '') IS NOT NULL AND nullif(trim(update_date), '') IS NOT NULL
), ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY _article ORDER BY _co DESC NULLS LAST, _ud DESC NULLS LAST) AS rk
    FROM src
), kept AS (
    SELECT * FROM ranked
    WHERE rk = 1 AND length(trim(cat_mch3_code)) = 1 AND lower(trim(cat_mch3_code)) NOT IN ('zpack', 'zartl')
), rows AS (
    SELECT CASE WHEN starts_with(_article, '0') THEN regexp_replace(_article, '^0+', '') ELSE _article END AS article_code,
           nullif(trim(article_name_text), '') AS article_name,
           cat_mch3_code, cat_mch2_code, cat_mch1_code, cat_mc_code,
           upper(coalesce(nullif(trim(attribute_zbrand), ''), 'NO BRAND')) AS brand,
           nullif(trim(attribute_ztile_size), '') AS tile_size,
           CASE WHEN coalesce(lower(trim(batch_flag)), '') = '' THEN 'No'
                WHEN lower(trim(batch_flag)) = 'x' THEN 'Yes' ELSE lower(trim(batch_flag)) END AS batch_flag,
           CASE WHEN lower(trim(bss_item_status)) = 'out of stock'
                     AND (nullif(trim(start_out_of_stock), '') IS NULL OR nullif(trim(end_out_of_stock), '') IS NULL)
                THEN 'READY' ELSE nullif(trim(bss_item_status), '') END AS bss_item_status,
           nullif(trim(bss_item_flag), '') AS bss_item_flag,
           nullif(trim(attribute_zitem_flag), '') AS item_flag,
           nullif(trim(uom_code), '') AS sales_uom,
           _ud AS update_date
    FROM kept
)
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY article_code ORDER BY
        article_name DESC NULLS LAST, cat_mch3_code DESC NULLS LAST, cat_mch2_code DESC NULLS LAST,
        cat_mch1_code DESC NULLS LAST, cat_mc_code DESC NULLS LAST, brand DESC NULLS LAST, tile_size DESC NULLS LAST,
        batch_flag DESC NULLS LAST, bss_item_status DESC NULLS LAST, bss_item_flag DESC NULLS LAST,
        item_flag DESC NULLS LAST, sales_uom DESC NULLS LAST, update_date DESC NULLS LAST) AS rn
    FROM rows
) WHERE rn = 1
