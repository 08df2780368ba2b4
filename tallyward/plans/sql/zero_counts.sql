SELECT health_area, unit_uid, facility_name, count(*) FILTER (typed_value = 0) AS zero_periods
FROM ${fact_rows} GROUP BY ALL
