-- Newest valid service-level request (fractions strictly between 0 and 1), else 0.95 / 0.90 / 0.85, with z factors.
WITH p AS (
    SELECT payload_id, received_at,
           try_cast(json_extract_string(trim(body), '$.class_a') AS DOUBLE) AS a,
           try_cast(json_extract_string(trim(body), '$.class_b') AS DOUBLE) AS b,
           try_cast(json_extract_string(trim(body), '$.class_c') AS DOUBLE) AS c
    FROM payloads WHERE target = 'service_level' AND starts_with(trim(body), '{') AND json_valid(trim(body))
), ok AS (
    SELECT * FROM p WHERE a > 0 AND a < 1 AND b > 0 AND b < 1 AND c > 0 AND c < 1
    ORDER BY received_at DESC, payload_id DESC LIMIT 1
), chosen AS (
    SELECT coalesce((SELECT a FROM ok), 0.95) AS a, coalesce((SELECT b FROM ok), 0.90) AS b,
           coalesce((SELECT c FROM ok), 0.85) AS c
), levels AS (
    SELECT 'A' AS product_class, a AS service_level FROM chosen
    UNION ALL SELECT 'B', b FROM chosen UNION ALL SELECT 'C', c FROM chosen
)
SELECT product_class, service_level, round({z_of_level}, 5) AS z FROM levels
