-- needs: accepted_payloads
WITH l1 AS (
    SELECT payload_id, batch_time,
           unnest(CASE WHEN starts_with(trim(body), '[') THEN json_extract(trim(body), '$[*]') ELSE [CAST(trim(body) AS JSON)] END) AS o1
    FROM accepted_payloads WHERE target = 'lead_time_cap'
), l2 AS (
    SELECT *, unnest(CASE WHEN json_type(o1, '$.data_merge') = 'ARRAY' THEN json_extract(o1, '$.data_merge[*]')
                          WHEN json_type(o1, '$.data_merge') = 'OBJECT' THEN [json_extract(o1, '$.data_merge')] END) AS o2
    FROM l1
), l3 AS (
    SELECT *, unnest(CASE WHEN json_type(o2, '$.data_merge') = 'ARRAY' THEN json_extract(o2, '$.data_merge[*]')
                          WHEN json_type(o2, '$.data_merge') = 'OBJECT' THEN [json_extract(o2, '$.data_merge')] END) AS o3
    FROM l2
)
SELECT payload_id,
       nullif(trim(json_extract_string(o1, '$.dc_code')), '') AS dc_code,
       nullif(trim(json_extract_string(o1, '$.dc_name')), '') AS dc_name,
       nullif(trim(json_extract_string(o2, '$.rdc_code')), '') AS rdc_code,
       nullif(trim(json_extract_string(o2, '$.rdc_name')), '') AS rdc_name,
       try_cast(trim(json_extract_string(o2, '$.lead_time_rdc')) AS SMALLINT) AS lead_time_rdc,
       try_cast(trim(json_extract_string(o2, '$.inventory_cap_value_rdc')) AS DECIMAL(24,8)) AS inventory_cap_value_rdc,
       nullif(trim(json_extract_string(o3, '$.franchise_code')), '') AS franchise_code,
       nullif(trim(json_extract_string(o3, '$.franchise_name')), '') AS franchise_name,
       try_cast(trim(json_extract_string(o3, '$.lead_time_fc')) AS SMALLINT) AS lead_time_fc,
       try_cast(trim(json_extract_string(o3, '$.inventory_cap_value_fc')) AS DECIMAL(24,8)) AS inventory_cap_value_fc,
       batch_time AS update_date
FROM l3
