WITH quarantine AS (
    SELECT (SELECT count(*) FROM ${quarantine_values}) / greatest(count(*), 1) AS rate FROM data_values
), gates AS (
    SELECT 'quarantine_rate' AS gate, rate AS observed, rate <= 0.1::DOUBLE AS passed FROM quarantine
    UNION ALL
    SELECT 'fact_not_empty', count(*), count(*) > 0 FROM ${fact_rows}
)
SELECT *, CASE WHEN bool_and(passed) OVER () THEN 0 ELSE 2 END AS exit_code FROM gates
