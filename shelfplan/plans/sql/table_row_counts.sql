SELECT 'sales_extract' AS table_name, count(*) AS n_rows, count(*) FILTER (WHERE nullif(trim(article_id), '') IS NULL) AS n_blank_code FROM sales_extract
UNION ALL SELECT 'order_extract', count(*), count(*) FILTER (WHERE nullif(trim(article_id), '') IS NULL) FROM order_extract
UNION ALL SELECT 'article_extract', count(*), count(*) FILTER (WHERE nullif(trim(article), '') IS NULL) FROM article_extract
UNION ALL SELECT 'price_extract', count(*), count(*) FILTER (WHERE nullif(trim(article), '') IS NULL) FROM price_extract
UNION ALL SELECT 'vendor_extract', count(*), count(*) FILTER (WHERE nullif(trim(article), '') IS NULL) FROM vendor_extract
UNION ALL SELECT 'grouping_extract', count(*), CAST(NULL AS BIGINT) FROM grouping_extract
UNION ALL SELECT 'tier_caps', count(*), CAST(NULL AS BIGINT) FROM tier_caps
UNION ALL SELECT 'sales_targets', count(*), CAST(NULL AS BIGINT) FROM sales_targets
UNION ALL SELECT 'stock_snapshots', count(*), count(*) FILTER (WHERE nullif(trim(article_code), '') IS NULL) FROM stock_snapshots
UNION ALL SELECT 'manual_overrides', count(*), count(*) FILTER (WHERE nullif(trim(article_code), '') IS NULL) FROM manual_overrides
UNION ALL SELECT 'payloads', count(*), CAST(NULL AS BIGINT) FROM payloads
UNION ALL SELECT 'task_log', count(*), CAST(NULL AS BIGINT) FROM task_log
UNION ALL SELECT 'absent_table', 0, CAST(NULL AS BIGINT)
