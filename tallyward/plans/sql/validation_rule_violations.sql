WITH series AS ${monthly_series}, tested AS (
    SELECT rule_id, l.unit_uid, l.period_start, rule_name, l.month_value AS left_value, comparison,
        r.month_value AS right_value,
        CASE WHEN abs(left_value - right_value) < 1e-6 THEN 0 ELSE left_value - right_value END AS gap
    FROM validation_rules
    JOIN series l ON l.element_uid = left_element_uid
    JOIN series r ON r.element_uid = right_element_uid AND r.unit_uid = l.unit_uid AND r.period_start = l.period_start
)
SELECT * EXCLUDE (gap) FROM tested
WHERE NOT CASE comparison
    WHEN '<' THEN gap < 0 WHEN '<=' THEN gap <= 0 WHEN '=' THEN gap = 0
    WHEN '!=' THEN gap <> 0 WHEN '>=' THEN gap >= 0 WHEN '>' THEN gap > 0 END
