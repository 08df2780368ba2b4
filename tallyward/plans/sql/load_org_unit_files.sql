SELECT DISTINCT snapshot_date, uid AS unit_uid, item_name AS unit_name, record ->> 'code' AS unit_code,
    CAST(record ->> 'level' AS INT) AS unit_level, record ->> 'path' AS unit_path,
    record ->> '$.parent.id' AS parent_uid,
    [g.name FOR g IN from_json(record -> 'groups', '[{"name": "VARCHAR"}]')] AS group_names
FROM ${archived_records} WHERE kind = 'unit'
