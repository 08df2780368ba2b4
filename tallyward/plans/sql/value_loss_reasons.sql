WITH tallies AS (
    SELECT element_uid, raw_value, count(*) AS entries,
        CASE
            WHEN NOT is_known_element THEN 'unknown_element'
            WHEN is_missing_value THEN 'missing'
            WHEN coalesce(value_type, '') NOT IN ('BOOLEAN', 'INTEGER_ZERO_OR_POSITIVE', 'NUMBER', 'PERCENTAGE')
                THEN 'unsupported_type'
            WHEN value_type = 'INTEGER_ZERO_OR_POSITIVE' AND regexp_full_match(raw_value, '[0-9]+')
                AND typed_value IS NULL THEN 'overflow'
            WHEN typed_value IS NULL THEN 'bad_format'
            WHEN value_type = 'PERCENTAGE' AND (typed_value < 0 OR typed_value > 100) THEN 'out_of_range'
            ELSE 'ok'
        END AS reason
    FROM ${typed_rows} GROUP BY ALL
)
SELECT element_uid, reason, sum(entries)::BIGINT AS row_count, count(raw_value) AS distinct_values,
    first(raw_value ORDER BY entries DESC, raw_value) FILTER (raw_value IS NOT NULL) AS commonest_value
FROM tallies GROUP BY ALL
