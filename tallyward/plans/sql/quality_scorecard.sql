WITH scoped AS (
    SELECT *,
        coalesce(combo_uid IN (SELECT combo_uid FROM option_combos), false) AS is_known_combo,
        unit_uid IN (SELECT unit_uid FROM org_units) AS is_known_unit,
        unnest(['district', 'region', 'country', 'all']) AS scope_level,
        unnest([district_uid, region_uid, country_uid, NULL]) AS scope_uid
    FROM ${placed_rows}
)
SELECT scope_level, scope_uid, quarter_label, count(*) AS row_count,
    count(*) FILTER (is_late_reported) AS late_rows,
    count(*) FILTER (is_explicit_zero) AS zero_rows,
    count(*) FILTER (is_missing_value) AS missing_rows,
    count(*) FILTER (NOT is_missing_value AND typed_value IS NULL) AS unusable_rows,
    count(*) FILTER (NOT is_known_element) AS unknown_element_rows,
    count(*) FILTER (NOT is_known_combo) AS unknown_combo_rows,
    count(*) FILTER (NOT is_known_unit) AS unknown_unit_rows
FROM scoped GROUP BY ALL
