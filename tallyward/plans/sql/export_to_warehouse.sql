WITH data_values AS (SELECT *, NULL::DATE AS received_on FROM ${ingest_value_files}),
    data_elements AS ${archived_elements}, option_combos AS ${archived_combos},
    org_units AS ${archived_units}, health_programs AS ${archived_programs}
SELECT dataset, row_count, exit_code FROM ${dataset_sizes}
