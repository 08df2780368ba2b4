SELECT element_uid, period_code, unit_uid, combo_uid, attribute_uid, raw_value, typed_value, period_start, period_end,
    updated_at, days_since_period_end, is_late_reported, is_explicit_zero, is_missing_value
FROM ${typed_rows}
