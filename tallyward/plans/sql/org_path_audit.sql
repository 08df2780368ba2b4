WITH ends AS (
    SELECT *,
        CASE WHEN parent_uid IS NULL THEN '/' || array_to_string(chain, '/') END AS rebuilt_path,
        CASE WHEN parent_uid IS NULL THEN len(chain)::INT END AS rebuilt_level
    FROM ${parent_walks}
    QUALIFY len(chain) = max(len(chain)) OVER (PARTITION BY unit_uid)
)
SELECT unit_uid, rebuilt_path, rebuilt_level,
    CASE
        WHEN list_contains(chain, parent_uid) THEN 'loop'
        WHEN parent_uid IS NOT NULL THEN 'orphan'
        WHEN unit_path IS DISTINCT FROM rebuilt_path THEN 'path_differs'
        WHEN unit_level IS DISTINCT FROM rebuilt_level THEN 'level_differs'
        ELSE 'ok'
    END AS audit_status
FROM ends JOIN (SELECT DISTINCT unit_uid, unit_path, unit_level FROM org_units) USING (unit_uid)
