-- needs: article_master
SELECT article_code, article_name, cat_mch3_code, cat_mch2_code, cat_mch1_code, cat_mc_code, brand, tile_size,
       batch_flag, bss_item_status, update_date
FROM article_master
