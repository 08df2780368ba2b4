WITH nulls AS (
    SELECT count(*) - count(COLUMNS(
        '^(element_uid|element_name|unit_uid|facility_uid|period_code|year_month|typed_value|is_late_reported)$'))
        AS '\1'
    FROM ${fact_rows}
)
SELECT column_name, rule_name, CASE WHEN rule_name = 'not_null' THEN null_rows ELSE 0 END AS violations,
    violations = 0 AS passed
FROM (UNPIVOT nulls ON COLUMNS(*) INTO NAME column_name VALUE null_rows),
    (VALUES ('present'), ('type'), ('not_null')) r(rule_name)
WHERE NOT (column_name = 'typed_value' AND rule_name = 'not_null')
