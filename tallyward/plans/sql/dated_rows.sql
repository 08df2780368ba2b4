-- Valid entries with their month, edit time, delay and flags.
WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_matches(period_code, '^[0-9]{4}(0[1-9]|1[0-2])') AND period_code[1:4] <> '0000'
            THEN TRY_CAST(period_code[1:4] || '-' || period_code[5:6] || '-01' AS DATE) END AS period_start,
        regexp_extract(
            last_updated,
            '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):\d\d(?::\d\d(?:\.\d+)?)?)(?:Z|([+-])(\d\d)(?::?(\d\d))?)?)?$',
            ['day', 'time', 'sign', 'hours', 'minutes']) AS stamp
    FROM ${valid_rows}
), timed AS (
    SELECT * EXCLUDE (stamp),
        last_day(period_start) AS period_end,
        strftime(period_start, '%Y-%m') AS year_month,
        strftime(period_start, '%Y') || '-Q' || quarter(period_start) AS quarter_label,
        CASE WHEN stamp.day >= '0001' THEN
            TRY_CAST(trim(stamp.day || ' ' || stamp.time) AS TIMESTAMP) - to_minutes(
                coalesce(TRY_CAST(stamp.sign || stamp.hours AS INT), 0) * 60
                + coalesce(TRY_CAST(stamp.sign || '0' || stamp.minutes AS INT), 0)) END AS updated_at
    FROM parsed
)
SELECT *,
    CAST(CAST(updated_at AS DATE) - period_end AS INT) AS days_since_period_end,
    coalesce(CAST(updated_at AS DATE) - period_end > 60, false) AS is_late_reported,
    coalesce(raw_value = '0', false) AS is_explicit_zero,
    coalesce(trim(raw_value, ' ') = '', true) AS is_missing_value
FROM timed
