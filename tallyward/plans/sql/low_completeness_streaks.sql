WITH low AS (
    SELECT *, period_start - to_months(row_number() OVER (PARTITION BY country_name ORDER BY period_start)::INT) AS run
    FROM ${country_completeness} JOIN ${dim_period} USING (period_code)
    WHERE length(period_code) = 6 AND period_start IS NOT NULL AND avg_completeness_percent < 80
)
SELECT country_name, min(period_start) AS streak_start, max(period_start) AS streak_end,
    count(*)::INT AS streak_months, min(avg_completeness_percent) AS lowest_percent
FROM low GROUP BY country_name, run HAVING count(*) >= 3
