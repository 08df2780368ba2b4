-- The latest archived registry, shaped like org_units.
SELECT uid AS unit_uid, item_name AS unit_name, CAST(record ->> 'level' AS INT) AS unit_level,
    record ->> 'path' AS unit_path
FROM ${archived_records} WHERE kind = 'unit' AND is_latest
