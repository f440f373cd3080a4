-- needs: pending_overrides
SELECT tier, article_code, dc_code, rdc_code, franchise_code, start_of_month,
       CASE WHEN upper(trim(manual_class)) IN ('A', 'B', 'C') THEN upper(trim(manual_class)) END AS manual_class,
       new_version AS adjust_version
FROM pending_overrides WHERE kind = 'class'
