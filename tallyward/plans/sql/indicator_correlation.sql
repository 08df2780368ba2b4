WITH series AS ${national_series}
SELECT a.country_name, a.element_uid AS element_a, b.element_uid AS element_b, count(*) AS point_count,
    CASE WHEN count(DISTINCT a.month_value) > 1 AND count(DISTINCT b.month_value) > 1
        THEN corr(a.month_value, b.month_value) END AS correlation
FROM series a
JOIN series b ON b.unit_uid = a.unit_uid AND b.period_start = a.period_start AND a.element_uid < b.element_uid
GROUP BY ALL HAVING count(*) >= 12
