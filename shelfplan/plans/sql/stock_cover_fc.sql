-- needs: daily_sales
WITH s AS (SELECT DISTINCT * FROM stock_snapshots WHERE tier = 'fc' AND trim(franchise_code) <> ''),
ranked AS (SELECT article_code, trim(franchise_code) AS franchise_code, kind, coalesce(quantity, 0) AS quantity,
                  rank() OVER (PARTITION BY article_code, trim(franchise_code), kind ORDER BY data_date DESC) AS rk FROM s),
stock AS (
    SELECT article_code, franchise_code, coalesce(sum(quantity) FILTER (WHERE rk = 1 AND kind = 'on_hand'), 0) AS on_hand_qty,
           coalesce(sum(quantity) FILTER (WHERE rk = 1 AND kind = 'in_transit'), 0) AS in_transit_qty
    FROM ranked GROUP BY ALL
), sold AS (
    SELECT article_code, franchise_code,
           CAST(sum(actual_sales_qty) FILTER (WHERE data_date BETWEEN DATE '2024-04-01' AND DATE '2024-06-30') AS DOUBLE) / 91 AS per_day,
           max(data_date) FILTER (WHERE actual_sales_qty > 0) AS last_sales_date
    FROM daily_sales GROUP BY ALL
)
SELECT article_code, franchise_code, on_hand_qty, in_transit_qty, coalesce(per_day, 0) AS qty_avg_day,
       CAST(on_hand_qty + in_transit_qty AS DOUBLE) / nullif(per_day, 0) AS days_of_cover, last_sales_date
FROM stock LEFT JOIN sold USING (article_code, franchise_code)
