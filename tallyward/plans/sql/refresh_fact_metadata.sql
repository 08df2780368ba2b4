WITH archived_fact AS (
    WITH data_elements AS ${archived_elements}, option_combos AS ${archived_combos},
        org_units AS ${archived_units}, health_programs AS ${archived_programs}
    SELECT * FROM ${fact_rows}
), both_facts AS (
    SELECT *, true AS is_before FROM archived_fact UNION ALL SELECT *, false FROM ${fact_rows}
)
SELECT health_area, year_month,
    count(*) FILTER (is_before) AS rows_before,
    count(*) FILTER (NOT is_before) AS rows_after,
    count(*) FILTER (is_before AND (element_name IS NULL OR unit_name IS NULL)) AS unresolved_before,
    count(*) FILTER (NOT is_before AND (element_name IS NULL OR unit_name IS NULL)) AS unresolved_after,
    sum(typed_value) FILTER (is_before) AS volume_before,
    sum(typed_value) FILTER (NOT is_before) AS volume_after
FROM both_facts GROUP BY ALL
