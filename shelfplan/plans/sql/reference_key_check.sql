-- needs: billing_lines, franchise_master, article_master
SELECT 'soff' AS ref_column, franchise_code AS code, count(*) AS n_rows FROM billing_lines
WHERE NOT blank_shop AND franchise_code NOT IN (SELECT franchise_code FROM franchise_master) GROUP BY franchise_code
UNION ALL
SELECT 'article_id', article_code, count(*) FROM billing_lines
WHERE NOT blank_article AND article_code NOT IN (SELECT article_code FROM article_master) GROUP BY article_code
