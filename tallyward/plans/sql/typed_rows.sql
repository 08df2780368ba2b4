-- Dated entries with their element and typed value.
SELECT r.*, e.element_name, e.value_type,
    e.element_uid IS NOT NULL AS is_known_element,
    r.element_uid IN (SELECT element_uid FROM data_elements WHERE aggregation_type = 'SUM') AS is_additive,
    r.element_uid IN (SELECT element_uid FROM data_elements WHERE aggregation_type = 'AVERAGE') AS is_rate,
    CASE
        WHEN value_type = 'BOOLEAN' AND raw_value IN ('true', 'True', '1') THEN 1
        WHEN value_type = 'BOOLEAN' AND raw_value IN ('false', 'False', '0') THEN 0
        WHEN value_type = 'INTEGER_ZERO_OR_POSITIVE' AND regexp_full_match(raw_value, '[0-9]+')
            AND TRY_CAST(raw_value AS DOUBLE) <= 2147483647 THEN TRY_CAST(raw_value AS DOUBLE)
        WHEN value_type IN ('NUMBER', 'PERCENTAGE') AND regexp_full_match(raw_value, '-?[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(raw_value AS DOUBLE)
    END AS typed_value
FROM ${dated_rows} r
LEFT JOIN ${dim_data_element} e ON e.element_uid = r.element_uid
