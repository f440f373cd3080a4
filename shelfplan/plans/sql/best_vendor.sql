-- needs: article_master
-- Preferred vendor per master article among the records with the article's greatest create and update date.
WITH v AS (
    SELECT *, trim(article) AS _article, try_cast(nullif(trim(create_date), '') AS DATE) AS _c,
           try_cast(nullif(trim(update_date), '') AS DATE) AS _u FROM vendor_extract
), mx AS (SELECT _article, max(_c) AS mc, max(_u) AS mu FROM v GROUP BY 1),
newest AS (
    SELECT v.* FROM v JOIN mx USING (_article)
    WHERE v._c = mx.mc AND v._u = mx.mu AND nullif(trim(v.update_date), '') IS NOT NULL AND nullif(trim(v.article), '') IS NOT NULL
), rows AS (
    SELECT CASE WHEN starts_with(_article, '0') THEN regexp_replace(_article, '^0+', '') ELSE _article END AS article_code,
           nullif(trim(vendor_code), '') AS vendor_code,
           nullif(trim(vendor_name), '') AS vendor_name,
           CASE WHEN coalesce(trim(po_price), '') IN ('', '#N/A') THEN 0 ELSE try_cast(trim(po_price) AS DECIMAL(24,8)) END AS purchase_price,
           try_cast(nullif(trim(purchase_info_start_date), '') AS DATE) AS purchase_start,
           try_cast(nullif(trim(purchase_info_end_date), '') AS DATE) AS purchase_end,
           CASE WHEN coalesce(trim(moq), '') = '' THEN 0 ELSE try_cast(trim(moq) AS DECIMAL(24,8)) END AS moq,
           CASE WHEN coalesce(trim(lead_time), '') = '' THEN 0 ELSE try_cast(trim(lead_time) AS SMALLINT) END AS lead_time,
           try_cast(substring(coalesce(CASE WHEN nullif(trim(vendor_code), '') <> '0' THEN nullif(trim(vendor_code), '') END, '9'), 1, 1) AS INTEGER) AS _digit,
           trim(vendor_name) AS _name
    FROM newest
)
SELECT * EXCLUDE (rn, _digit, _name) FROM (
    SELECT *, row_number() OVER (PARTITION BY article_code ORDER BY _digit IS NULL, _digit, purchase_price IS NULL,
        purchase_price DESC, purchase_end IS NULL, purchase_end DESC, _name IS NULL, _name,
        vendor_code ASC NULLS FIRST, vendor_name ASC NULLS FIRST, purchase_price ASC NULLS FIRST,
        purchase_start ASC NULLS FIRST, purchase_end ASC NULLS FIRST, moq ASC NULLS FIRST, lead_time ASC NULLS FIRST) AS rn
    FROM rows
) WHERE rn = 1 AND article_code IN (SELECT article_code FROM article_master)
