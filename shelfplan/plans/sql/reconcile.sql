-- needs: daily_sales, report_sales
-- Recomputed daily sales against the published week x month report per article, shop and month.
WITH s AS (SELECT article_code, franchise_code, start_of_month, sum(actual_sales_qty) AS sq, sum(actual_sales_value) AS sv
           FROM daily_sales GROUP BY ALL),
r AS (SELECT article_code, franchise_code, start_of_month, sum(actual_sales_qty) AS rq, sum(actual_sales_value) AS rv
      FROM report_sales GROUP BY ALL),
j AS (SELECT coalesce(s.article_code, r.article_code) AS article_code, coalesce(s.franchise_code, r.franchise_code) AS franchise_code,
             coalesce(s.start_of_month, r.start_of_month) AS start_of_month,
             CAST(coalesce(sq, 0) AS DECIMAL(38,8)) AS source_qty, CAST(coalesce(rq, 0) AS DECIMAL(38,8)) AS report_qty,
             CAST(coalesce(sv, 0) AS DECIMAL(38,8)) AS source_value, CAST(coalesce(rv, 0) AS DECIMAL(38,8)) AS report_value
      FROM s FULL JOIN r ON s.article_code = r.article_code AND s.franchise_code = r.franchise_code AND s.start_of_month = r.start_of_month)
SELECT *, round(source_qty, 2) = round(report_qty, 2) AS qty_equal, round(source_value, 2) = round(report_value, 2) AS value_equal FROM j
