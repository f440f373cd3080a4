-- Newest pending planner override per tier key and month with the version it receives.
WITH o AS (
    SELECT kind, lower(trim(tier)) AS tier, trim(article_code) AS article_code, trim(dc_code) AS dc_code,
           CASE WHEN lower(trim(tier)) IN ('fc', 'rdc') THEN trim(rdc_code) END AS rdc_code,
           CASE WHEN lower(trim(tier)) = 'fc' THEN trim(franchise_code) END AS franchise_code,
           start_of_month, adjust_version, update_date, manual_class, manual_min, manual_max
    FROM manual_overrides
), pend AS (
    SELECT *, row_number() OVER (PARTITION BY kind, tier, article_code, dc_code, rdc_code, franchise_code, start_of_month
        ORDER BY update_date DESC NULLS LAST, manual_class DESC NULLS LAST, manual_min DESC NULLS LAST, manual_max DESC NULLS LAST) AS rn
    FROM o WHERE adjust_version = -1
), top AS (
    SELECT kind, tier, article_code, dc_code, rdc_code, franchise_code, start_of_month, max(adjust_version) AS top
    FROM o WHERE adjust_version >= 0 GROUP BY ALL
)
SELECT p.*, CAST(coalesce(t.top, 0) + 1 AS SMALLINT) AS new_version
FROM pend p LEFT JOIN top t ON p.kind = t.kind AND p.tier IS NOT DISTINCT FROM t.tier
 AND p.article_code IS NOT DISTINCT FROM t.article_code AND p.dc_code IS NOT DISTINCT FROM t.dc_code
 AND p.rdc_code IS NOT DISTINCT FROM t.rdc_code AND p.franchise_code IS NOT DISTINCT FROM t.franchise_code
 AND p.start_of_month IS NOT DISTINCT FROM t.start_of_month
WHERE p.rn = 1
