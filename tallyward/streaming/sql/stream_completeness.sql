WITH arrivals AS (
    SELECT unit_uid, period_start, country_name, element_uid, min(received_on) AS arrived_on
    FROM ${fact_rows}
    WHERE program_uid IS NOT NULL AND period_start IS NOT NULL AND typed_value IS NOT NULL GROUP BY ALL
), running AS (
    SELECT *, count(*) OVER (PARTITION BY unit_uid, period_start ORDER BY arrived_on) AS so_far
    FROM arrivals JOIN ${expected_indicator_counts} USING (country_name)
)
SELECT unit_uid, period_start, count(*) AS reported_elements, expected_indicators,
    100 * count(*) / expected_indicators AS completeness_percent,
    min(arrived_on) FILTER (100 * so_far >= 80 * expected_indicators) AS reached_80_on
FROM running GROUP BY unit_uid, period_start, expected_indicators
