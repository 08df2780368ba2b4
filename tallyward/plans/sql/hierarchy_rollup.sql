WITH credited AS (
    SELECT unit_uid, element_uid, month_value,
        strftime(period_start, '%Y') || '-Q' || quarter(period_start) AS quarter_label,
        element_uid IN (SELECT element_uid FROM data_elements WHERE aggregation_type = 'AVERAGE') AS is_rate,
        unnest(list_distinct([unit_uid]
            || [piece FOR piece IN string_split(coalesce(unit_path, ''), '/') IF piece <> ''])) AS node_uid
    FROM ${monthly_series} JOIN ${unit_places} USING (unit_uid)
)
SELECT node_uid, element_uid, quarter_label, node_name, node_level,
    count(DISTINCT unit_uid) AS unit_count, count(*) AS value_count,
    CASE WHEN bool_or(is_rate) THEN avg(month_value) ELSE sum(month_value) END AS quarter_value
FROM credited
LEFT JOIN (SELECT DISTINCT unit_uid, unit_name, unit_level FROM org_units) n(node_uid, node_name, node_level)
    USING (node_uid)
GROUP BY ALL
