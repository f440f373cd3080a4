-- needs: daily_sales, article_master
-- Day-of-month sales shares per category over the months 2024-05 .. 2024-07.
WITH h AS (
    SELECT m.cat_mch3_code, d.article_code, d.franchise_code, d.day, CAST(d.actual_sales_value AS DOUBLE) AS v
    FROM daily_sales d JOIN article_master m USING (article_code)
    WHERE d.start_of_month BETWEEN DATE '2024-05-01' AND DATE '2024-07-01'
), n AS (
    SELECT day(x) AS day, count(*) AS n_days
    FROM (SELECT unnest(generate_series(DATE '2024-05-01', DATE '2024-07-31', INTERVAL 1 DAY)) AS x) GROUP BY 1
), a AS (
    SELECT cat_mch3_code, article_code, franchise_code, h.day, sum(v) / max(n.n_days) AS avg
    FROM h JOIN n ON n.day = h.day GROUP BY ALL
), p AS (
    SELECT *, CASE WHEN sum(avg) OVER (PARTITION BY cat_mch3_code) <> 0
                   THEN avg / sum(avg) OVER (PARTITION BY cat_mch3_code) ELSE 0 END AS prop
    FROM a
)
SELECT * FROM p WHERE prop > 0
