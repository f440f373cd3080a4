-- needs: daily_sales, match_billing_to_orders, best_vendor
-- Every calendar day of a window is a row, with 0 where nothing was sold.
WITH months AS (SELECT CAST(unnest(generate_series(DATE '2022-03-01', DATE '2024-06-01', INTERVAL 1 MONTH)) AS DATE) AS m),
days AS (SELECT m, CAST(unnest(generate_series(m - INTERVAL 2 MONTH, m + INTERVAL 1 MONTH - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS d FROM months),
pairs AS (SELECT DISTINCT article_code, franchise_code, m FROM daily_sales JOIN days ON data_date = d),
sold AS (
    SELECT p.article_code, p.franchise_code, p.m, coalesce(s.actual_sales_qty, 0) AS q, coalesce(s.actual_sales_value, 0) AS v
    FROM pairs p JOIN days USING (m)
    LEFT JOIN daily_sales s ON s.article_code = p.article_code AND s.franchise_code = p.franchise_code AND s.data_date = d
), orders AS (
    SELECT article_code, franchise_code, m, sum(actual_sales_order_flag) AS n
    FROM match_billing_to_orders JOIN days ON data_date = d GROUP BY ALL
)
SELECT article_code, franchise_code, m AS start_of_month, CAST(sum(q) AS DOUBLE) / 3 AS qty_avg_month, CAST(sum(v) AS DOUBLE) / 3 AS value_avg_month,
       CAST(sum(q) AS DOUBLE) / count(*) AS qty_avg_day, stddev_samp(CAST(q AS DOUBLE)) AS qty_stddev_day,
       coalesce(any_value(n), 0) AS order_count, CAST(sum(q) AS DOUBLE) * coalesce(any_value(purchase_price), 0) AS purchase_value
FROM sold LEFT JOIN orders USING (article_code, franchise_code, m) LEFT JOIN best_vendor USING (article_code)
GROUP BY article_code, franchise_code, m
