SELECT snapshot_date, uid AS program_uid, item_name AS program_name, record ->> 'healthArea' AS health_area,
    record ->> 'country' AS country, record ->> 'reportingFrequency' AS reporting_frequency,
    unnest(from_json(record -> 'dataElements', '["VARCHAR"]')) AS element_uid
FROM ${archived_records} WHERE kind = 'program'
