WITH views AS (
    SELECT *, received_on - period_end <= days_after AS is_known
    FROM (SELECT *, unnest([30, 60, 90, 180]) AS days_after FROM ${placed_rows})
    WHERE is_additive AND period_start IS NOT NULL
), ranked AS (
    SELECT *,
        row_number() OVER (observation ORDER BY updated_at DESC NULLS LAST, raw_value DESC NULLS LAST) = 1
            AS wins_finally,
        is_known AND row_number() OVER (
            observation ORDER BY is_known DESC, updated_at DESC NULLS LAST, raw_value DESC NULLS LAST) = 1 AS wins_then
    FROM views
    WINDOW observation AS (PARTITION BY days_after, element_uid, period_code, unit_uid, combo_uid, attribute_uid)
)
SELECT country_name, period_start, days_after,
    count(*) FILTER (wins_then) AS known_count, coalesce(sum(typed_value) FILTER (wins_then), 0) AS known_volume,
    count(*) FILTER (wins_finally) AS final_count, coalesce(sum(typed_value) FILTER (wins_finally), 0) AS final_volume
FROM ranked GROUP BY ALL
