SELECT snapshot_date, kind, uid, item_name,
    record ->> 'valueType' AS value_type, record ->> 'aggregationType' AS aggregation_type,
    CAST(record ->> 'zeroIsSignificant' AS BOOLEAN) AS zero_is_significant,
    record ->> '$.categoryCombo.name' AS category_combo_name,
    [g.name FOR g IN from_json(record -> 'dataElementGroups', '[{"name": "VARCHAR"}]')] AS group_names
FROM ${archived_records} WHERE kind = 'element'
UNION
SELECT snapshot_date, kind, uid, item_name, NULL, NULL, NULL, NULL, NULL FROM ${archived_records} WHERE kind = 'combo'
