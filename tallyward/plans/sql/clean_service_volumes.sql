SELECT health_area, quarter_label,
    round(sum(typed_value::VARCHAR::DECIMAL(38, 12)), 2)::DOUBLE AS total_service_volume
FROM ${current_rows} LEFT JOIN ${program_listings} USING (element_uid, country_name)
WHERE is_additive AND period_start IS NOT NULL AND typed_value IS NOT NULL GROUP BY ALL
