WITH centred AS (
    SELECT unit_uid, element_uid, period_start, month_value, median(month_value) OVER series AS series_median
    FROM ${monthly_series}
    WINDOW series AS (PARTITION BY unit_uid, element_uid) QUALIFY count(*) OVER series >= 12
), scaled AS (
    SELECT *, median(abs(month_value - series_median)) OVER (PARTITION BY unit_uid, element_uid) AS series_mad
    FROM centred
)
SELECT *, 0.6745 * (month_value - series_median) / nullif(series_mad, 0) AS robust_score
FROM scaled WHERE abs(robust_score) > 3.5
