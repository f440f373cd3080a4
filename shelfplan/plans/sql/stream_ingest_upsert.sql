-- needs: accepted_payloads
WITH items AS (
    SELECT payload_id, received_at, batch_time,
           unnest(CASE WHEN starts_with(trim(body), '[') THEN json_extract(trim(body), '$[*]') ELSE [CAST(trim(body) AS JSON)] END) AS o,
           generate_subscripts(CASE WHEN starts_with(trim(body), '[') THEN json_extract(trim(body), '$[*]') ELSE [CAST(trim(body) AS JSON)] END, 1) AS pos
    FROM accepted_payloads WHERE target = 'lead_time_cap_rdc' AND action = 'insert'
), t AS (
    SELECT nullif(trim(json_extract_string(o, '$.dc_code')), '') AS dc_code,
           nullif(trim(json_extract_string(o, '$.rdc_code')), '') AS rdc_code,
           nullif(trim(json_extract_string(o, '$.dc_name')), '') AS dc_name,
           nullif(trim(json_extract_string(o, '$.rdc_name')), '') AS rdc_name,
           try_cast(trim(json_extract_string(o, '$.lead_time_rdc')) AS SMALLINT) AS lead_time_rdc,
           try_cast(trim(json_extract_string(o, '$.inventory_cap_value_rdc')) AS DECIMAL(24,8)) AS inventory_cap_value_rdc,
           batch_time AS update_date, received_at, payload_id, pos
    FROM items
)
-- Applying items in arrival order with "not older than stored" keeps, per key, the last item carrying the newest time.
SELECT dc_code, rdc_code, dc_name, rdc_name, lead_time_rdc, inventory_cap_value_rdc, update_date FROM (
    SELECT *, row_number() OVER (PARTITION BY dc_code, rdc_code
                                 ORDER BY update_date DESC, received_at DESC, payload_id DESC, pos DESC) AS rn FROM t
) WHERE rn = 1
