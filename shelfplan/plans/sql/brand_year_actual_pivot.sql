-- needs: daily_sales, article_master
WITH m AS (
    SELECT a.cat_mch1_code, a.brand, d.start_of_month, sum(d.actual_sales_value) AS v
    FROM daily_sales d JOIN article_master a USING (article_code) GROUP BY ALL
), p AS (
    SELECT cat_mch1_code, brand, CAST(year(start_of_month) AS INTEGER) AS year,
    {months}
    FROM m GROUP BY ALL
)
SELECT *, CAST({total} AS DECIMAL(38,2)) AS total FROM p
