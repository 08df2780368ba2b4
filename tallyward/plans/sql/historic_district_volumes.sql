WITH credited AS (
    SELECT string_split(h.unit_path, '/')[4] AS district_uid, c.district_uid AS district_today,
        quarter_label, typed_value
    FROM ${current_rows} c
    LEFT JOIN ${org_unit_history} h ON h.unit_uid = c.unit_uid AND h.valid_from <= c.period_start
        AND c.period_start < coalesce(h.valid_to, DATE 'infinity')
    WHERE is_additive AND period_start IS NOT NULL AND typed_value IS NOT NULL
)
SELECT district_uid, quarter_label, count(*) AS row_count, sum(typed_value) AS volume,
    count(*) FILTER (district_uid IS DISTINCT FROM district_today) AS moved_rows
FROM credited GROUP BY ALL
