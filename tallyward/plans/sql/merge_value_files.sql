WITH stored AS ${dedupe_latest},
both_sources AS (
    SELECT * FROM data_values UNION ALL BY NAME SELECT * FROM ${ingest_value_files}
), merged AS (
    WITH data_values AS (SELECT * FROM both_sources) SELECT * FROM ${dedupe_latest}
)
SELECT m.* EXCLUDE (row_count),
    CASE
        WHEN s.row_count IS NULL THEN 'inserted'
        WHEN m.raw_value IS DISTINCT FROM s.raw_value OR m.updated_at IS DISTINCT FROM s.updated_at THEN 'updated'
        ELSE 'kept'
    END AS outcome
FROM merged m
LEFT JOIN stored s ON s.element_uid = m.element_uid AND s.period_code = m.period_code AND s.unit_uid = m.unit_uid
    AND s.combo_uid IS NOT DISTINCT FROM m.combo_uid AND s.attribute_uid IS NOT DISTINCT FROM m.attribute_uid
