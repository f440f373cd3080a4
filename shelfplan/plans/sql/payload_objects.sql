-- Every object of every request body with its level (nested lead time requests have three levels).
WITH p AS (SELECT payload_id, target, action, trim(body) AS b FROM payloads WHERE json_valid(trim(body))),
l1 AS (
    SELECT payload_id, target, action, 1 AS level,
           unnest(CASE WHEN starts_with(b, '[') THEN json_extract(b, '$[*]') WHEN starts_with(b, '{') THEN [CAST(b AS JSON)] END) AS obj
    FROM p
),
l2 AS (
    SELECT payload_id, target, action, 2 AS level,
           unnest(CASE WHEN json_type(obj, '$.data_merge') = 'ARRAY' THEN json_extract(obj, '$.data_merge[*]')
                       WHEN json_type(obj, '$.data_merge') = 'OBJECT' THEN [json_extract(obj, '$.data_merge')] END) AS obj
    FROM l1 WHERE target = 'lead_time_cap'
),
l3 AS (
    SELECT payload_id, target, action, 3 AS level,
           unnest(CASE WHEN json_type(obj, '$.data_merge') = 'ARRAY' THEN json_extract(obj, '$.data_merge[*]')
                       WHEN json_type(obj, '$.data_merge') = 'OBJECT' THEN [json_extract(obj, '$.data_merge')] END) AS obj
    FROM l2
)
SELECT * FROM l1 UNION ALL SELECT * FROM l2 UNION ALL SELECT * FROM l3
