-- Entries that have an element, a period and a unit.
SELECT * FROM data_values
WHERE element_uid IS NOT NULL AND period_code IS NOT NULL AND unit_uid IS NOT NULL
