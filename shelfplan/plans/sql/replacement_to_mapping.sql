-- needs: article_shop_mapping, replacement_to_article_master
SELECT m.article_code, m.franchise_code, r.article_replace_code, r.replace_start, r.replace_end
FROM article_shop_mapping m JOIN replacement_to_article_master r USING (article_code)
