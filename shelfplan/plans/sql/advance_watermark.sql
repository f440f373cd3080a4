SELECT table_name, max(CASE WHEN year(d) < 9999 THEN d END) AS watermark FROM (
    SELECT 'article_extract' AS table_name, try_cast(nullif(trim(update_date), '') AS DATE) AS d FROM article_extract
    UNION ALL SELECT 'price_extract', try_cast(nullif(trim(update_date), '') AS DATE) FROM price_extract
    UNION ALL SELECT 'vendor_extract', try_cast(nullif(trim(purchase_info_start_date), '') AS DATE) FROM vendor_extract
    UNION ALL SELECT 'sales_extract', try_cast(nullif(trim(create_date), '') AS DATE) FROM sales_extract
    UNION ALL SELECT 'order_extract', try_cast(nullif(trim(create_date), '') AS DATE) FROM order_extract
    UNION ALL SELECT 'grouping_extract', try_cast(nullif(trim(create_date), '') AS DATE) FROM grouping_extract
) GROUP BY table_name
