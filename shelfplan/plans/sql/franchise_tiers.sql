-- Latest row per code of each tier of the lead time and cap input (ties: greatest other values).
SELECT * FROM (
    SELECT lower(trim(tier)) AS tier, nullif(trim(dc_code), '') AS dc_code, nullif(trim(dc_name), '') AS dc_name,
           nullif(trim(rdc_code), '') AS rdc_code, nullif(trim(rdc_name), '') AS rdc_name,
           nullif(trim(franchise_code), '') AS franchise_code, nullif(trim(franchise_name), '') AS franchise_name,
           CAST(lead_time AS SMALLINT) AS lead_time, CAST(inventory_cap_value AS DECIMAL(24,8)) AS cap, update_date
    FROM tier_caps
)
