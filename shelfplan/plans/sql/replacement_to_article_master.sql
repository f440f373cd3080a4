-- needs: accepted_payloads, article_master
WITH items AS (
    SELECT payload_id, received_at,
           unnest(CASE WHEN starts_with(trim(body), '[') THEN json_extract(trim(body), '$[*]') ELSE [CAST(trim(body) AS JSON)] END) AS o,
           generate_subscripts(CASE WHEN starts_with(trim(body), '[') THEN json_extract(trim(body), '$[*]') ELSE [CAST(trim(body) AS JSON)] END, 1) AS pos
    FROM accepted_payloads WHERE target = 'article_replacement'
), r AS (
    SELECT trim(json_extract_string(o, '$.article_code')) AS article_code,
           json_extract_string(o, '$.article_replace_code') AS rc, json_extract_string(o, '$.replace_start') AS rs,
           json_extract_string(o, '$.replace_end') AS re, upper(trim(json_extract_string(o, '$.replace_active_flag'))) = 'Y' AS active,
           row_number() OVER (PARTITION BY trim(json_extract_string(o, '$.article_code'))
                              ORDER BY received_at DESC, payload_id DESC, pos DESC) AS rn
    FROM items
)
SELECT article_code,
       CASE WHEN active THEN trim(rc) ELSE article_code END AS article_replace_code,
       CASE WHEN active THEN coalesce(try_cast(nullif(trim(rs), '') AS DATE), DATE '1990-01-01') END AS replace_start,
       CASE WHEN active THEN coalesce(try_cast(nullif(trim(re), '') AS DATE), DATE '9999-12-31') END AS replace_end
FROM r WHERE rn = 1 AND article_code IN (SELECT article_code FROM article_master)
