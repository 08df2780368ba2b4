WITH records AS (
    SELECT * FROM ${archived_records} WHERE kind = 'unit'
), snapshots AS (
    SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
    FROM (SELECT DISTINCT snapshot_date FROM records)
), states AS (
    SELECT uid AS unit_uid, snapshot_date, next_date,
        [item_name, record ->> 'level', record ->> 'path', record ->> '$.parent.id'] AS state
    FROM records JOIN snapshots USING (snapshot_date) WHERE is_last_of_uid AND uid IS NOT NULL
), marked AS (
    SELECT *,
        lag(next_date) OVER w IS DISTINCT FROM snapshot_date OR lag(state) OVER w IS DISTINCT FROM state AS is_start
    FROM states WINDOW w AS (PARTITION BY unit_uid ORDER BY snapshot_date)
), dated AS (
    SELECT *, max(snapshot_date) FILTER (is_start) OVER (PARTITION BY unit_uid ORDER BY snapshot_date) AS valid_from
    FROM marked
)
SELECT unit_uid, valid_from, next_date AS valid_to, next_date IS NULL AS is_current,
    state[1] AS unit_name, state[2]::INT AS unit_level, state[3] AS unit_path, state[4] AS parent_uid
FROM dated
QUALIFY row_number() OVER (PARTITION BY unit_uid, valid_from ORDER BY snapshot_date DESC) = 1
