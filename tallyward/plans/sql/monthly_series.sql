SELECT unit_uid, element_uid, period_start, count(*) AS value_count,
    CASE WHEN is_rate THEN avg(typed_value) ELSE sum(typed_value) END AS month_value, is_additive
FROM ${current_rows} SEMI JOIN org_units USING (unit_uid)
WHERE period_start IS NOT NULL AND typed_value IS NOT NULL
GROUP BY unit_uid, element_uid, period_start, is_rate, is_additive
