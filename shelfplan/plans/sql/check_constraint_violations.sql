SELECT r.rule, t.tier, t.dc_code, t.rdc_code, t.franchise_code, CAST(t.lead_time AS SMALLINT) AS lead_time,
       CAST(t.inventory_cap_value AS DECIMAL(24,8)) AS inventory_cap_value, t.update_date
FROM tier_caps t JOIN (VALUES ('lead_time_non_negative'), ('cap_non_negative'), ('tier_known')) r(rule)
  ON (r.rule = 'lead_time_non_negative' AND t.lead_time < 0)
  OR (r.rule = 'cap_non_negative' AND t.inventory_cap_value < 0)
  OR (r.rule = 'tier_known' AND t.tier NOT IN ('fc', 'rdc', 'dc'))
