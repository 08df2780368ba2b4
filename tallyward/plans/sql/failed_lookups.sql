-- One row per valid entry and uid that its lookup table lacks.
WITH valid AS ${valid_rows}
SELECT 'element' AS kind, element_uid AS uid, * FROM valid ANTI JOIN data_elements USING (element_uid)
UNION ALL
SELECT 'combo', combo_uid, * FROM valid ANTI JOIN option_combos USING (combo_uid)
UNION ALL
SELECT 'unit', unit_uid, * FROM valid ANTI JOIN org_units USING (unit_uid)
