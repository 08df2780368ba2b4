-- The latest archived programs, shaped like health_programs.
SELECT uid AS program_uid, record ->> 'healthArea' AS health_area, record ->> 'country' AS country,
    from_json(record -> 'dataElements', '["VARCHAR"]') AS element_uids
FROM ${archived_records} WHERE kind = 'program' AND is_latest
