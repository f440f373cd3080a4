-- needs: pending_overrides
SELECT tier, article_code, dc_code, rdc_code, franchise_code, start_of_month,
       CAST(CASE WHEN manual_min > 0 THEN ceil(manual_min) END AS DECIMAL(20,0)) AS manual_min,
       CAST(CASE WHEN manual_max > 0 THEN ceil(manual_max) END AS DECIMAL(20,0)) AS manual_max,
       new_version AS adjust_version
FROM pending_overrides WHERE kind = 'min_max'
