SELECT element_uid, period_code, unit_uid, combo_uid, attribute_uid, raw_value, updated_at,
    first_received, last_received
FROM ${current_rows}
