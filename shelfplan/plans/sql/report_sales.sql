-- needs: daily_sales
SELECT article_code, franchise_code, start_of_week, start_of_month, sum(actual_sales_qty) AS actual_sales_qty,
       sum(actual_sales_value) AS actual_sales_value
FROM daily_sales GROUP BY ALL
