WITH ranked AS (
    SELECT *,
        row_number() OVER (observation ORDER BY updated_at DESC NULLS LAST, raw_value DESC NULLS LAST) AS place,
        rank() OVER (observation ORDER BY updated_at DESC NULLS LAST, raw_value DESC NULLS LAST) AS version_place
    FROM ${placed_rows}
    WINDOW observation AS (PARTITION BY element_uid, period_code, unit_uid, combo_uid, attribute_uid)
)
SELECT country_name, period_start, count(*) AS row_count,
    count(*) FILTER (place = 1) AS current_count,
    count(*) FILTER (place > version_place) AS copy_count,
    count(*) FILTER (place = version_place AND place > 1) AS superseded_count,
    coalesce(sum(typed_value), 0) AS raw_volume,
    coalesce(sum(typed_value) FILTER (place = 1), 0) AS clean_volume,
    raw_volume / nullif(clean_volume, 0) AS inflation_ratio
FROM ranked GROUP BY country_name, period_start
