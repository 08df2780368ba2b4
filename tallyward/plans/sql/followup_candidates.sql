-- The rows of predict_followup without the score.
SELECT element_uid, period_code, unit_uid, combo_uid, attribute_uid, raw_value, received_on, followup
FROM ${valid_rows} WHERE received_on >= DATE '2024-07-01'
