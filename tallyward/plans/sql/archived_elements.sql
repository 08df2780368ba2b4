-- The latest archived elements, shaped like data_elements.
SELECT uid AS element_uid, item_name AS element_name, record ->> 'valueType' AS value_type,
    record ->> 'aggregationType' AS aggregation_type
FROM ${archived_records} WHERE kind = 'element' AND is_latest
