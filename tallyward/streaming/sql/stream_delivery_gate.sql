WITH judged AS (
    SELECT received_on, element_uid IS NULL OR period_code IS NULL OR unit_uid IS NULL AS is_quarantined,
        coalesce(element_uid IN (SELECT element_uid FROM data_elements)
            AND combo_uid IN (SELECT combo_uid FROM option_combos)
            AND unit_uid IN (SELECT unit_uid FROM org_units), false) AS is_resolved
    FROM data_values
)
SELECT received_on, count(*) AS entry_count, count(*) FILTER (is_quarantined) AS quarantined_count,
    count(*) FILTER (NOT is_quarantined AND NOT is_resolved) AS unresolved_count,
    quarantined_count / entry_count AS quarantine_rate, 10 * quarantined_count <= entry_count AS passed
FROM judged GROUP BY received_on
