-- needs: reconcile, article_master
SELECT m.cat_mch3_code, r.start_of_month, CAST(sum(source_qty) AS DECIMAL(38,8)) AS source_qty,
       CAST(sum(report_qty) AS DECIMAL(38,8)) AS report_qty, CAST(sum(source_value) AS DECIMAL(38,8)) AS source_value,
       CAST(sum(report_value) AS DECIMAL(38,8)) AS report_value,
       sum(source_qty) - sum(report_qty) BETWEEN -1 AND 1 AS qty_ok,
       sum(source_value) - sum(report_value) BETWEEN -1 AND 1 AS value_ok
FROM reconcile r LEFT JOIN article_master m USING (article_code)
GROUP BY m.cat_mch3_code, r.start_of_month
