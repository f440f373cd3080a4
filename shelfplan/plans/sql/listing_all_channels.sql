-- needs: article_master, franchise_master
WITH ch AS (
    SELECT channel_code, channel_type, max(channel_name) AS channel_name FROM (
        SELECT trim(franchise_code) AS channel_code, 'fc' AS channel_type, franchise_name AS channel_name FROM franchise_master
        UNION ALL SELECT trim(rdc_code), 'rdc', rdc_name FROM franchise_master
        UNION ALL SELECT trim(dc_code), 'dc', dc_name FROM franchise_master
    ) WHERE channel_code IS NOT NULL GROUP BY ALL
)
SELECT ch.channel_code, ch.channel_type, m.article_code, ch.channel_name
FROM article_master m CROSS JOIN ch
WHERE m.bss_item_status IS NOT NULL AND lower(m.bss_item_status) <> 'inactive'
