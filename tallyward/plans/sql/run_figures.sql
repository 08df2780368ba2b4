-- What one warehouse load of the archives takes in.
WITH data_values AS (SELECT *, NULL::DATE AS received_on FROM ${ingest_value_files}),
    data_elements AS ${archived_elements}, option_combos AS ${archived_combos},
    org_units AS ${archived_units}, health_programs AS ${archived_programs},
    files AS (
        SELECT count(*) AS file_count, count(*) FILTER (document IS NULL) AS unreadable_files FROM ${value_documents}
    ),
    entries AS (
        SELECT count(*) AS entry_count, count(*) FILTER (is_quarantined) AS quarantined_count,
            count(*) FILTER (NOT is_quarantined) AS valid_count
        FROM data_values
    )
SELECT * FROM files, entries, ${unresolved_stats}, (SELECT count(*) AS fact_rows FROM ${fact_rows}),
    (SELECT DISTINCT exit_code FROM ${quality_gates})
