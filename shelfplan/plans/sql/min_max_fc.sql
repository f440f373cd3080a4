-- needs: abc_pairs_fc, abc_class_fc, franchise_master, service_levels
WITH x AS (
    SELECT p.article_code, p.franchise_code, c.class_by_order AS product_class, s.z,
           CAST(p.qty AS DOUBLE) AS q, p.qty2, p.pv, f.inventory_cap_value_fc AS cap,
           CASE WHEN p.article_lead_time > 0 THEN p.article_lead_time
                WHEN f.lead_time_fc IS NOT NULL THEN f.lead_time_fc ELSE 5 END AS lead
    FROM abc_pairs_fc p JOIN abc_class_fc c USING (article_code, franchise_code)
    LEFT JOIN franchise_master f USING (franchise_code)
    LEFT JOIN service_levels s ON s.product_class = c.class_by_order
), y AS (
    SELECT *, sqrt(greatest((qty2 - q * q / 91.0) / 90.0, 0)) AS sd, q / 91.0 AS avg_day, q / 3.0 AS avg_month,
           sum(pv) OVER (PARTITION BY franchise_code) AS pvt
    FROM x
), z AS (
    SELECT *, CAST(ceil(z * sd * sqrt(lead)) AS BIGINT) AS safety_stock,
           CAST(ceil(z * sd * sqrt(lead) + lead * avg_day) AS BIGINT) AS min_qty,
           coalesce(ceil((CAST(cap AS DOUBLE) * pv / nullif(pvt, 0)) / nullif(pv / nullif(avg_month, 0), 0)), 0) AS max0
    FROM y
)
SELECT article_code, franchise_code, DATE '2024-06-01' AS start_of_month, product_class, safety_stock, min_qty,
       CAST(CASE WHEN max0 <= min_qty THEN ceil(min_qty + (min_qty - safety_stock + 0.5) / 2)
                 WHEN max0 <= min_qty + (min_qty - safety_stock) / 2 THEN ceil(max0 + (min_qty - safety_stock + 0.5) / 2)
                 ELSE ceil(max0) END AS BIGINT) AS max_qty
FROM z
