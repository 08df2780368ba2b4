-- The additive series of units whose country is known.
SELECT country_name, unit_uid, element_uid, period_start, month_value
FROM ${monthly_series} JOIN ${unit_places} USING (unit_uid) WHERE is_additive AND country_name IS NOT NULL
