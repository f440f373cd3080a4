-- needs: billing_lines
SELECT article_code, franchise_code, data_date, CAST(-sum(qty) AS DECIMAL(38,8)) AS return_qty,
       CAST(-sum(value) AS DECIMAL(38,8)) AS return_value, count(*) AS return_lines
FROM billing_lines
WHERE NOT blank_article AND NOT blank_shop AND (qty < 0 OR value < 0)
  AND data_date BETWEEN DATE '2022-01-01' AND DATE '2024-07-01'
GROUP BY ALL
