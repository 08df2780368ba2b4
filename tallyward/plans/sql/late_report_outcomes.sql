-- The rows of predict_late_reports without the probability.
SELECT unit_uid, period_start, min(days_since_period_end) > 60 AS was_late
FROM ${dated_rows} SEMI JOIN org_units USING (unit_uid)
WHERE days_since_period_end IS NOT NULL AND period_start >= DATE '2024-01-01' GROUP BY ALL
