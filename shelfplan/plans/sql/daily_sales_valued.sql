-- needs: daily_sales, article_prices, best_vendor, accepted_payloads, article_master, replacement_to_article_master
WITH p AS (
    SELECT d.*, r.article_replace_code, r.replace_start, r.replace_end,
           CASE WHEN data_date BETWEEN sales_pro_start AND sales_pro_end THEN sales_price_pro ELSE sales_price END AS sp,
           CASE WHEN data_date <= purchase_end THEN purchase_price ELSE 0 END AS pp
    FROM daily_sales d LEFT JOIN article_prices USING (article_code) LEFT JOIN best_vendor USING (article_code)
    LEFT JOIN replacement_to_article_master r USING (article_code)
), q AS (
    SELECT *, CASE WHEN coalesce(sp, 0) IN (0, 0.01) THEN actual_sales_price ELSE CAST(sp AS DOUBLE) END AS sales_price,
           CASE WHEN coalesce(pp, 0) IN (0, 0.01) THEN 0.8 * actual_sales_price ELSE CAST(pp AS DOUBLE) END AS purchase_price
    FROM p
)
SELECT article_code, franchise_code, data_date,
       CASE WHEN data_date BETWEEN replace_start AND replace_end THEN article_replace_code ELSE article_code END AS plan_article_code,
       actual_sales_qty, actual_sales_value, sales_price, purchase_price,
       purchase_price * CAST(actual_sales_qty AS DOUBLE) AS purchase_value
FROM q
