WITH edits AS (
    SELECT nullif(lower(trim(stored_by, ' ')), '') AS account, updated_at, unit_uid
    FROM ${dated_rows} WHERE account IS NOT NULL AND updated_at IS NOT NULL
), marked AS (
    SELECT *,
        coalesce(updated_at > lag(updated_at) OVER (PARTITION BY account ORDER BY updated_at) + INTERVAL 30 MINUTE,
            true) AS is_start
    FROM edits
), numbered AS (
    SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY account ORDER BY updated_at) AS session_no FROM marked
)
SELECT account, min(updated_at) AS session_start, max(updated_at) AS session_end, count(*) AS row_count,
    count(DISTINCT unit_uid) AS unit_count
FROM numbered GROUP BY account, session_no
