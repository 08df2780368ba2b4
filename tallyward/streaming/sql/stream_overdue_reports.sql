WITH reports AS (
    SELECT unit_uid, period_start AS reported_month, min(received_on) AS received_on
    FROM ${placed_rows} WHERE unit_level = 4 AND period_start IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT unit_uid, today, unnest(generate_series(min(reported_month), today, INTERVAL 1 MONTH))::DATE AS period_start
    FROM reports, (SELECT max(received_on) AS today FROM data_values) GROUP BY unit_uid, today
), deadlines AS (
    SELECT unit_uid, period_start, last_day(period_start) + 60 AS deadline FROM calendar WHERE deadline < today
)
SELECT unit_uid, period_start, deadline, min(received_on) FILTER (reported_month = period_start) AS arrived_on
FROM deadlines JOIN reports USING (unit_uid) GROUP BY ALL
HAVING bool_or(received_on <= deadline AND reported_month < period_start)
    AND NOT bool_or(received_on <= deadline AND reported_month = period_start)
