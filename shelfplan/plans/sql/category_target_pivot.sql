-- needs: category_target_current_previous
WITH k AS (
    SELECT cat_mch3_code, start_of_month, 'current' AS kind, current_target AS v FROM category_target_current_previous
    UNION ALL SELECT cat_mch3_code, start_of_month, 'previous', previous_target FROM category_target_current_previous
), p AS (
    SELECT cat_mch3_code, CAST(year(start_of_month) AS INTEGER) AS year, kind,
    {months0}
    FROM k GROUP BY ALL HAVING count(v) > 0
)
SELECT cat_mch3_code, year, kind, * EXCLUDE (cat_mch3_code, year, kind), CAST({total} AS DECIMAL(38,0)) AS total FROM p
