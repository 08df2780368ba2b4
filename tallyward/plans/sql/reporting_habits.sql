-- The rows of facility_segments without the segment.
WITH placed AS ${placed_rows}
SELECT unit_uid, avg(is_late_reported::INT) AS late_share, avg(is_explicit_zero::INT) AS zero_share,
    avg(is_missing_value::INT) AS missing_share,
    count(DISTINCT period_start) / (SELECT greatest(count(DISTINCT period_start), 1) FROM placed) AS month_share
FROM placed WHERE unit_level = 4 GROUP BY unit_uid
