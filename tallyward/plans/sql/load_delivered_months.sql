WITH stored AS (SELECT year_month, typed_value, true AS is_stored FROM ${fact_rows}),
    delivered AS (
        WITH data_values AS (SELECT *, NULL::DATE AS received_on FROM ${ingest_value_files})
        SELECT year_month, typed_value, false FROM ${fact_rows}
    )
SELECT year_month,
    CASE WHEN bool_and(is_stored) THEN 'kept' WHEN bool_or(is_stored) THEN 'replaced' ELSE 'new' END AS load_status,
    count(*) FILTER (is_stored) AS rows_before, count(*) AS rows_after, sum(typed_value) AS volume_after
FROM (FROM stored UNION ALL FROM delivered) GROUP BY year_month
