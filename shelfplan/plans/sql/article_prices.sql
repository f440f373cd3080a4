-- needs: article_master
-- Newest price version per cleaned article code of the master.
WITH p AS (
    SELECT CASE WHEN starts_with(trim(article), '0') THEN regexp_replace(trim(article), '^0+', '') ELSE trim(article) END AS article_code,
           try_cast(nullif(trim(create_date), '') AS DATE) AS _c, try_cast(nullif(trim(update_date), '') AS DATE) AS _u,
           *
    FROM price_extract WHERE nullif(trim(update_date), '') IS NOT NULL
), r AS (SELECT *, dense_rank() OVER (PARTITION BY article_code ORDER BY _c DESC NULLS LAST, _u DESC NULLS LAST) AS rk FROM p),
rows AS (
    SELECT article_code,
           CASE WHEN coalesce(trim(sales_normal_price), '') IN ('', '#N/A') THEN 0 ELSE try_cast(trim(sales_normal_price) AS DECIMAL(24,8)) END AS sales_price,
           CASE WHEN coalesce(trim(sales_promotion_price), '') IN ('', '#N/A') THEN 0 ELSE try_cast(trim(sales_promotion_price) AS DECIMAL(24,8)) END AS sales_price_pro,
           coalesce(try_cast(nullif(trim(sales_promotion_start_date), '') AS DATE), DATE '1990-01-01') AS sales_pro_start,
           coalesce(try_cast(nullif(trim(sales_promotion_end_date), '') AS DATE), DATE '9999-12-31') AS sales_pro_end
    FROM r WHERE rk = 1
)
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY article_code ORDER BY sales_price DESC NULLS LAST,
        sales_price_pro DESC NULLS LAST, sales_pro_start DESC NULLS LAST, sales_pro_end DESC NULLS LAST) AS rn FROM rows
) WHERE rn = 1 AND article_code IN (SELECT article_code FROM article_master)
