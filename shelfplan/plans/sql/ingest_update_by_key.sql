-- needs: accepted_payloads
WITH start AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT trim(dc_code) AS dc_code, trim(rdc_code) AS rdc_code, CAST(lead_time AS SMALLINT) AS lead_time,
               CAST(inventory_cap_value AS DECIMAL(24,8)) AS inventory_cap_value,
               row_number() OVER (PARTITION BY trim(dc_code), trim(rdc_code) ORDER BY update_date DESC NULLS LAST,
                   CAST(lead_time AS SMALLINT) DESC NULLS LAST, CAST(inventory_cap_value AS DECIMAL(24,8)) DESC NULLS LAST) AS rn
        FROM tier_caps WHERE lower(trim(tier)) = 'rdc'
    ) WHERE rn = 1
), items AS (
    SELECT payload_id, received_at,
           unnest(CASE WHEN starts_with(trim(body), '[') THEN json_extract(trim(body), '$[*]') ELSE [CAST(trim(body) AS JSON)] END) AS o,
           generate_subscripts(CASE WHEN starts_with(trim(body), '[') THEN json_extract(trim(body), '$[*]') ELSE [CAST(trim(body) AS JSON)] END, 1) AS pos
    FROM accepted_payloads WHERE target = 'lead_time_cap_rdc' AND action = 'update'
), u AS (
    SELECT trim(json_extract_string(o, '$.dc_code')) AS dc_code, trim(json_extract_string(o, '$.rdc_code')) AS rdc_code,
           received_at, payload_id, pos,
           json_extract_string(o, '$.lead_time_rdc') AS lt, json_extract_string(o, '$.inventory_cap_value_rdc') AS cap
    FROM items
), lt AS (
    SELECT u.dc_code, u.rdc_code, try_cast(trim(lt) AS SMALLINT) AS v, received_at, payload_id, pos, s.lead_time AS s
    FROM u JOIN start s USING (dc_code, rdc_code) WHERE lt IS NOT NULL
), cap AS (
    SELECT u.dc_code, u.rdc_code, try_cast(trim(cap) AS DECIMAL(24,8)) AS v, received_at, payload_id, pos, s.inventory_cap_value AS s
    FROM u JOIN start s USING (dc_code, rdc_code) WHERE cap IS NOT NULL
), lt2 AS (
    SELECT dc_code, rdc_code, arg_max(v, (received_at, payload_id, pos)) AS v,
           bool_or(v IS DISTINCT FROM coalesce(prev, s)) AS ch
    FROM (SELECT *, lag(v) OVER (PARTITION BY dc_code, rdc_code ORDER BY received_at, payload_id, pos) AS prev FROM lt)
    GROUP BY ALL
), cap2 AS (
    SELECT dc_code, rdc_code, arg_max(v, (received_at, payload_id, pos)) AS v,
           bool_or(v IS DISTINCT FROM coalesce(prev, s)) AS ch
    FROM (SELECT *, lag(v) OVER (PARTITION BY dc_code, rdc_code ORDER BY received_at, payload_id, pos) AS prev FROM cap)
    GROUP BY ALL
)
SELECT s.dc_code, s.rdc_code, CAST(CASE WHEN l.ch IS NOT NULL THEN l.v ELSE s.lead_time END AS SMALLINT) AS lead_time,
       CAST(CASE WHEN c.ch IS NOT NULL THEN c.v ELSE s.inventory_cap_value END AS DECIMAL(24,8)) AS inventory_cap_value,
       coalesce(l.ch, false) OR coalesce(c.ch, false) AS changed
FROM start s LEFT JOIN lt2 l USING (dc_code, rdc_code) LEFT JOIN cap2 c USING (dc_code, rdc_code)
