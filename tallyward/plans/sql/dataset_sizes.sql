-- The rows of each warehouse dataset. Only the rejects are written after a failed gate.
WITH sizes(dataset, stage, stored_rows) AS (
    SELECT 'quarantine_values', 'rejects', count(*) FROM ${quarantine_values}
    UNION ALL SELECT 'unresolved_elements', 'rejects', count(*) FROM ${failed_lookups} WHERE kind = 'element'
    UNION ALL SELECT 'unresolved_combos', 'rejects', count(*) FROM ${failed_lookups} WHERE kind = 'combo'
    UNION ALL SELECT 'unresolved_units', 'rejects', count(*) FROM ${failed_lookups} WHERE kind = 'unit'
    UNION ALL SELECT 'facility_completeness', 'model', count(*) FROM ${facility_completeness}
    UNION ALL SELECT 'dim_data_element', 'model', count(*) FROM ${dim_data_element}
    UNION ALL SELECT 'dim_org_unit', 'model', count(*) FROM ${dim_org_unit}
    UNION ALL SELECT 'dim_period', 'model', count(*) FROM ${dim_period}
    UNION ALL SELECT 'dim_program', 'model', count(*) FROM ${dim_program}
    UNION ALL SELECT 'fact', 'model', count(*) FROM ${fact_rows}
    UNION ALL SELECT 'mom_change', 'reports', count(*) FROM ${mom_change}
    UNION ALL SELECT 'rolling_average', 'reports', count(*) FROM ${rolling_average}
    UNION ALL SELECT 'country_reporting_rate', 'reports', count(*) FROM ${country_reporting_rate}
    UNION ALL SELECT 'top_underreporting', 'reports', count(*) FROM ${top_underreporting}
    UNION ALL SELECT 'service_volumes', 'reports', count(*) FROM ${service_volumes}
    UNION ALL SELECT 'country_completeness', 'reports', count(*) FROM ${country_completeness}
    UNION ALL SELECT 'coverage_matrix', 'reports', count(DISTINCT element_uid) FROM ${valid_rows}
    UNION ALL SELECT 'low_completeness_countries', 'reports', count(*) FROM ${low_completeness_countries}
)
SELECT dataset, stage, exit_code, CASE WHEN exit_code = 0 OR stage = 'rejects' THEN stored_rows END AS row_count
FROM sizes, (SELECT DISTINCT exit_code FROM ${quality_gates})
