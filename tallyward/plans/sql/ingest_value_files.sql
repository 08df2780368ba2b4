SELECT file_id,
    entry ->> 'dataElement' AS element_uid, entry ->> 'period' AS period_code, entry ->> 'orgUnit' AS unit_uid,
    entry ->> 'categoryOptionCombo' AS combo_uid, entry ->> 'attributeOptionCombo' AS attribute_uid,
    entry ->> 'value' AS raw_value, entry ->> 'storedBy' AS stored_by, entry ->> 'created' AS created,
    entry ->> 'lastUpdated' AS last_updated, entry ->> 'comment' AS comment_text,
    CASE entry ->> 'followup' WHEN 'true' THEN true WHEN 'false' THEN false END AS followup,
    element_uid IS NULL OR period_code IS NULL OR unit_uid IS NULL AS is_quarantined
FROM (SELECT file_id, unnest(json_extract(document, '$.dataValues[*]')) AS entry FROM ${value_documents})
