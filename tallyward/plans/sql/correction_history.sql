SELECT element_uid, period_code, unit_uid, combo_uid, attribute_uid,
    row_number() OVER in_order::INT AS version_no, updated_at, raw_value,
    lag(raw_value) OVER in_order AS previous_value,
    min(received_on) AS first_received, count(*) AS row_count,
    version_no = count(*) OVER observation AS is_current
FROM ${dated_rows}
GROUP BY element_uid, period_code, unit_uid, combo_uid, attribute_uid, updated_at, raw_value
WINDOW observation AS (PARTITION BY element_uid, period_code, unit_uid, combo_uid, attribute_uid),
    in_order AS (observation ORDER BY updated_at NULLS FIRST, raw_value NULLS FIRST)
QUALIFY count(*) OVER observation > 1
