WITH p AS (
    SELECT payload_id, received_at, row_number() OVER (ORDER BY received_at, payload_id) AS class_version,
           trim(body) AS b
    FROM payloads WHERE target = 'class_criteria'
), c AS (
    SELECT *, try_cast(json_extract_string(b, '$.class_a') AS DECIMAL(24,8)) AS class_a,
           try_cast(json_extract_string(b, '$.class_b') AS DECIMAL(24,8)) AS class_b,
           try_cast(json_extract_string(b, '$.class_c') AS DECIMAL(24,8)) AS class_c
    FROM p WHERE starts_with(b, '{') AND json_valid(b)
)
SELECT class_a, class_b, class_c, CAST(class_version AS INTEGER) AS class_version, 'Y' AS class_convert_flag
FROM c WHERE class_a >= 0 AND class_a <= class_b AND class_b <= class_c AND class_c <= 1
ORDER BY received_at DESC, payload_id DESC LIMIT 1
