-- needs: daily_sales
SELECT article_code, start_of_month, count(DISTINCT franchise_code) AS shops FROM daily_sales GROUP BY ALL
