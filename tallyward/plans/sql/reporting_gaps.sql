WITH calendar AS (
    SELECT min(period_start) AS opening, max(period_start) AS closing,
        unnest(generate_series(min(period_start), max(period_start), INTERVAL 1 MONTH))::DATE AS period_start
    FROM ${dim_period}
), silent AS (
    SELECT *, period_start - to_months(row_number() OVER (PARTITION BY unit_uid ORDER BY period_start)::INT) AS run
    FROM (SELECT DISTINCT unit_uid FROM org_units WHERE unit_level = 4) CROSS JOIN calendar
    ANTI JOIN ${dated_rows} USING (unit_uid, period_start)
)
SELECT unit_uid, min(period_start) AS gap_start, max(period_start) AS gap_end, count(*)::INT AS gap_months,
    CASE
        WHEN gap_start = opening AND gap_end = closing THEN 'never'
        WHEN gap_start = opening THEN 'before_first'
        WHEN gap_end = closing THEN 'ongoing'
        ELSE 'between'
    END AS gap_kind
FROM silent GROUP BY unit_uid, run, opening, closing
