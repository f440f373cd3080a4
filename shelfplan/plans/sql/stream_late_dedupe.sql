SELECT billing_no, soff, sale_order, item_number, article_id, create_date, sale_qty, net_inc_tax
FROM (SELECT DISTINCT * FROM sales_extract WHERE try_cast(nullif(trim(create_date), '') AS DATE) IS NOT NULL)
