SELECT *,
    100 * volume / nullif(sum(volume) OVER (PARTITION BY country_name, element_uid, quarter_label), 0) AS share_percent
FROM (
    SELECT country_name, element_uid, quarter_label, combo_uid, combo_name, count(*) AS row_count,
        sum(typed_value) AS volume
    FROM ${current_rows}
    LEFT JOIN (SELECT DISTINCT combo_uid, combo_name FROM option_combos) USING (combo_uid)
    WHERE is_additive AND period_start IS NOT NULL AND typed_value IS NOT NULL GROUP BY ALL
)
