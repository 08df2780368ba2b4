WITH weights AS (
    SELECT kind, uid, count(*) AS row_count, count(DISTINCT unit_uid) AS unit_count,
        min(received_on) AS first_received, max(received_on) AS last_received
    FROM ${failed_lookups} GROUP BY ALL
), traces AS (
    SELECT kind, uid, snapshot_date AS last_listed, item_name AS last_name FROM ${archived_records}
    QUALIFY row_number() OVER (PARTITION BY kind, uid ORDER BY snapshot_date DESC, item_name NULLS LAST) = 1
)
SELECT * FROM weights LEFT JOIN traces USING (kind, uid)
