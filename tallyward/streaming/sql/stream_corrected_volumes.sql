SELECT country_name, element_uid, period_start, count(*) AS observation_count, count(typed_value) AS usable_count,
    coalesce(sum(typed_value), 0) AS volume
FROM ${current_rows} WHERE is_additive AND period_start IS NOT NULL GROUP BY ALL
