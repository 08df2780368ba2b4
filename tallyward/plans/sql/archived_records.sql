-- Every record of every readable metadata and registry export.
WITH documents AS (
    SELECT file_id, snapshot_date, kind, json_extract(TRY_CAST(json_text AS JSON), '$.' || list)::JSON AS records
    FROM metadata_files,
        (VALUES ('element', 'dataElements'), ('combo', 'categoryOptionCombos'), ('program', 'programs')) k(kind, list)
    UNION ALL
    SELECT file_id, snapshot_date, 'unit', json_extract(TRY_CAST(json_text AS JSON), '$.organisationUnits')
    FROM org_unit_files
), records AS (
    SELECT file_id, snapshot_date, kind,
        unnest(json_extract(records, '$[*]')) AS record,
        generate_subscripts(json_extract(records, '$[*]'), 1) AS position
    FROM documents
)
SELECT *, record ->> 'id' AS uid, record ->> 'name' AS item_name,
    snapshot_date = max(snapshot_date) OVER (PARTITION BY kind) AS is_latest,
    row_number() OVER (PARTITION BY kind, snapshot_date, record ->> 'id' ORDER BY file_id DESC, position DESC) = 1
        AS is_last_of_uid
FROM records
