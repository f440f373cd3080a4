WITH p AS (SELECT *, trim(article) AS _k, try_cast(nullif(trim(update_date), '') AS DATE) AS _d FROM price_extract),
mx AS (SELECT _k, max(_d) AS newest FROM p GROUP BY 1)
SELECT p.* EXCLUDE (_k, _d) FROM p LEFT JOIN mx ON p._k IS NOT DISTINCT FROM mx._k
WHERE p._d IS NULL OR p._d >= CAST(date_trunc('month', mx.newest) - INTERVAL 3 MONTH AS DATE)
