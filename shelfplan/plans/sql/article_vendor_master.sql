WITH v AS (
    SELECT *, CASE WHEN starts_with(trim(article), '0') THEN regexp_replace(trim(article), '^0+', '') ELSE trim(article) END AS article_code,
           trim(vendor_code) AS _vendor, try_cast(nullif(trim(create_date), '') AS DATE) AS _c,
           try_cast(nullif(trim(update_date), '') AS DATE) AS _u
    FROM vendor_extract WHERE nullif(trim(article), '') IS NOT NULL AND nullif(trim(vendor_code), '') IS NOT NULL
), r AS (SELECT *, dense_rank() OVER (PARTITION BY _vendor, article_code ORDER BY _c DESC NULLS LAST, _u DESC NULLS LAST) AS rk FROM v),
rows AS (
    SELECT _vendor AS vendor_code, article_code,
           CASE WHEN coalesce(trim(po_price), '') IN ('', '#N/A') THEN 0 ELSE try_cast(trim(po_price) AS DECIMAL(24,8)) END AS purchase_price,
           try_cast(nullif(trim(purchase_info_start_date), '') AS DATE) AS purchase_start,
           try_cast(nullif(trim(purchase_info_end_date), '') AS DATE) AS purchase_end,
           {discounts}
    FROM r WHERE rk = 1
)
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY vendor_code, article_code ORDER BY purchase_price DESC NULLS LAST,
        purchase_start DESC NULLS LAST, purchase_end DESC NULLS LAST, {discount_order}) AS rn FROM rows
) WHERE rn = 1
