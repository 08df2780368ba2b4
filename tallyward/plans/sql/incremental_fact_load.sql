-- The first load is a subset of the second, so a month is unchanged exactly if its row count is.
SELECT year_month,
    CASE WHEN rows_before = 0 THEN 'new' WHEN rows_before = rows_after THEN 'unchanged' ELSE 'changed' END
        AS load_status,
    rows_before, rows_after, volume_after
FROM (
    SELECT year_month, count(*) FILTER (received_on < DATE '2024-10-01') AS rows_before, count(*) AS rows_after,
        sum(typed_value) AS volume_after
    FROM ${fact_rows} GROUP BY ALL
)
