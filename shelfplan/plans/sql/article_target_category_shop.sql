-- needs: day_shares_category_shop, category_shop_target
WITH t AS (
    SELECT cat_mch3_code, franchise_code, start_of_month AS m, sales_target_value AS t, day(last_day(start_of_month)) AS last
    FROM category_shop_target WHERE sales_target_value IS NOT NULL
), k AS (
    SELECT t.m, t.t, s.article_code, s.franchise_code, s.day, s.prop,
           sum(s.prop) OVER (PARTITION BY t.cat_mch3_code, t.franchise_code, t.m) AS p
    FROM t JOIN day_shares_category_shop s ON s.cat_mch3_code = t.cat_mch3_code AND s.franchise_code = t.franchise_code
     AND s.day <= t.last
), d AS (
    SELECT article_code, franchise_code, CAST(m + INTERVAL (day - 1) DAY AS DATE) AS data_date, m, t * prop / p AS alloc FROM k
)
SELECT article_code, franchise_code, CAST(date_trunc('week', data_date) AS DATE) AS start_of_week, m AS start_of_month,
       sum(alloc) AS sales_target_value
FROM d GROUP BY ALL
