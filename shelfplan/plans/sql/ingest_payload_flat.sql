-- needs: accepted_payloads
WITH items AS (
    SELECT payload_id, batch_time,
           unnest(CASE WHEN starts_with(trim(body), '[') THEN json_extract(trim(body), '$[*]') ELSE [CAST(trim(body) AS JSON)] END) AS o
    FROM accepted_payloads WHERE target = 'lead_time_cap_rdc' AND action = 'insert'
)
SELECT payload_id,
       nullif(trim(json_extract_string(o, '$.dc_code')), '') AS dc_code,
       nullif(trim(json_extract_string(o, '$.dc_name')), '') AS dc_name,
       nullif(trim(json_extract_string(o, '$.rdc_code')), '') AS rdc_code,
       nullif(trim(json_extract_string(o, '$.rdc_name')), '') AS rdc_name,
       try_cast(trim(json_extract_string(o, '$.lead_time_rdc')) AS SMALLINT) AS lead_time_rdc,
       try_cast(trim(json_extract_string(o, '$.inventory_cap_value_rdc')) AS DECIMAL(24,8)) AS inventory_cap_value_rdc,
       batch_time AS update_date
FROM items
