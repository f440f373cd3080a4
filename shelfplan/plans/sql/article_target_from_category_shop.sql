-- needs: article_target_category_shop
SELECT * FROM article_target_category_shop
