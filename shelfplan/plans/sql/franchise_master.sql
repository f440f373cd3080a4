-- needs: franchise_tiers
WITH fc AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY franchise_code ORDER BY update_date DESC NULLS LAST,
        tier DESC NULLS LAST, dc_code DESC NULLS LAST, dc_name DESC NULLS LAST, rdc_code DESC NULLS LAST,
        rdc_name DESC NULLS LAST, franchise_name DESC NULLS LAST, lead_time DESC NULLS LAST, cap DESC NULLS LAST) AS rn
        FROM franchise_tiers WHERE tier = 'fc' AND franchise_code IS NOT NULL) WHERE rn = 1
), rdc AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rdc_code ORDER BY update_date DESC NULLS LAST,
        tier DESC NULLS LAST, dc_code DESC NULLS LAST, dc_name DESC NULLS LAST, rdc_name DESC NULLS LAST,
        franchise_code DESC NULLS LAST, franchise_name DESC NULLS LAST, lead_time DESC NULLS LAST, cap DESC NULLS LAST) AS rn
        FROM franchise_tiers WHERE tier = 'rdc' AND rdc_code IS NOT NULL) WHERE rn = 1
), dc AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dc_code ORDER BY update_date DESC NULLS LAST,
        tier DESC NULLS LAST, dc_name DESC NULLS LAST, rdc_code DESC NULLS LAST, rdc_name DESC NULLS LAST,
        franchise_code DESC NULLS LAST, franchise_name DESC NULLS LAST, lead_time DESC NULLS LAST, cap DESC NULLS LAST) AS rn
        FROM franchise_tiers WHERE tier = 'dc' AND dc_code IS NOT NULL) WHERE rn = 1
)
SELECT fc.franchise_code, CAST(1 AS SMALLINT) AS franchise_priority, fc.franchise_name,
       fc.rdc_code, rdc.rdc_name, fc.dc_code, dc.dc_name,
       fc.cap AS inventory_cap_value_fc, rdc.cap AS inventory_cap_value_rdc, dc.cap AS inventory_cap_value_dc,
       fc.lead_time AS lead_time_fc, rdc.lead_time AS lead_time_rdc, dc.lead_time AS lead_time_dc,
       CASE WHEN coalesce(fc.franchise_code = fc.rdc_code, false) AND coalesce(fc.franchise_code = fc.dc_code, false) THEN 'DRF'
            WHEN coalesce(fc.franchise_code = fc.rdc_code, false) THEN 'RF'
            WHEN coalesce(fc.franchise_code = fc.dc_code, false) THEN 'DF' ELSE 'F' END AS relation_flag,
       CAST(greatest(fc.update_date, rdc.update_date, dc.update_date) AS DATE) AS update_date
FROM fc LEFT JOIN rdc ON rdc.rdc_code = fc.rdc_code LEFT JOIN dc ON dc.dc_code = fc.dc_code
