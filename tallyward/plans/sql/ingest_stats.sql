WITH files_used AS (SELECT DISTINCT kind, file_id FROM ${archived_records} WHERE is_latest)
SELECT count(*) AS entry_count,
    count(*) FILTER (is_quarantined) AS quarantined_count,
    count(*) FILTER (NOT is_quarantined) AS valid_count,
    (SELECT count(*) FROM files_used WHERE kind = 'element') AS metadata_files,
    (SELECT count(*) FROM files_used WHERE kind = 'unit') AS org_unit_files,
    (SELECT count(*) FROM files_used WHERE kind = 'program') AS program_files
FROM ${ingest_value_files}
