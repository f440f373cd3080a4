-- needs: article_prices
SELECT * FROM article_prices
