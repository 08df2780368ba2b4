WITH data_values AS ${ingest_value_files}
SELECT health_area, year_month, count(*) AS row_count, count(DISTINCT unit_uid) AS unit_count,
    count(*) FILTER (is_late_reported) AS late_rows, sum(typed_value) AS volume
FROM ${fact_rows} GROUP BY ALL
