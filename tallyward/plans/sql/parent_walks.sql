-- Every walk up the parent links, one row per step, stopping before a unit comes up twice.
WITH RECURSIVE units AS (
    SELECT DISTINCT unit_uid, parent_unit.uid AS parent_uid FROM org_units
), walks AS (
    SELECT unit_uid, [unit_uid] AS chain, parent_uid FROM units
    UNION ALL
    SELECT w.unit_uid, list_prepend(u.unit_uid, w.chain), u.parent_uid
    FROM walks w JOIN units u ON u.unit_uid = w.parent_uid
    WHERE NOT list_contains(w.chain, u.unit_uid)
)
SELECT * FROM walks
