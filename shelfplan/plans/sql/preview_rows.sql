-- needs: daily_sales
SELECT article_code, franchise_code, data_date, actual_sales_qty, actual_sales_value FROM daily_sales
ORDER BY article_code, franchise_code, data_date LIMIT 10
