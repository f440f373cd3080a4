-- Typed billing lines: cleaned codes, business date, numbers with blank as 0.
SELECT nullif(trim(billing_no), '') AS billing_no, trim(sale_order) AS sales_order_id,
       CASE WHEN starts_with(trim(article_id), '00') THEN regexp_replace(trim(article_id), '^0+', '') ELSE trim(article_id) END AS article_code,
       trim(soff) AS franchise_code,
       soff AS soff_raw,
       try_cast(nullif(trim(create_date), '') AS DATE) AS data_date,
       CASE WHEN coalesce(trim(sale_qty), '') = '' THEN 0 ELSE try_cast(trim(sale_qty) AS DECIMAL(24,8)) END AS qty,
       CASE WHEN coalesce(trim(net_inc_tax), '') = '' THEN 0 ELSE try_cast(trim(net_inc_tax) AS DECIMAL(24,8)) END AS value,
       nullif(trim(article_id), '') IS NULL AS blank_article,
       nullif(trim(soff), '') IS NULL AS blank_shop,
       nullif(trim(sale_order), '') IS NULL AS blank_order
FROM sales_extract
