SELECT country_name, period_start,
    count(*) FILTER (received_on <= period_end + 60) AS accepted_rows,
    count(*) FILTER (received_on > period_end + 60) AS diverted_rows,
    coalesce(sum(typed_value) FILTER (received_on <= period_end + 60), 0) AS accepted_volume,
    coalesce(sum(typed_value) FILTER (received_on > period_end + 60), 0) AS diverted_volume,
    (SELECT max(received_on) FROM data_values) > period_end + 60 AS is_closed
FROM ${placed_rows} WHERE period_start IS NOT NULL GROUP BY country_name, period_start, period_end
