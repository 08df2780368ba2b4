SELECT 'service_volumes' AS report, count(*) AS row_count, sum(total_service_volume) AS measure_total
FROM ${service_volumes}
UNION ALL
SELECT 'country_completeness', count(*), sum(avg_completeness_percent) FROM ${country_completeness}
UNION ALL
SELECT 'coverage_matrix', count(DISTINCT element_uid), sum(covered)::DOUBLE FROM ${coverage_matrix}
UNION ALL
SELECT 'low_completeness_countries', count(*), sum(low_periods)::DOUBLE FROM ${low_completeness_countries}
