WITH counts AS (
    SELECT file_id, count(*) AS entries, count(*) FILTER (is_quarantined) AS quarantined
    FROM ${ingest_value_files} GROUP BY ALL
)
SELECT file_id,
    CASE WHEN document IS NULL THEN 'unreadable' WHEN entries IS NULL THEN 'no_entries' ELSE 'ok' END AS file_status,
    coalesce(entries, 0) AS entry_count,
    coalesce(quarantined, 0) AS quarantined_count,
    coalesce(entries - quarantined, 0) AS valid_count,
    CASE WHEN json_text IS NOT NULL THEN nullif(min(file_id) OVER (PARTITION BY json_text), file_id) END
        AS first_copy_id
FROM ${value_documents} LEFT JOIN counts USING (file_id)
