-- The latest archived option combos, shaped like option_combos.
SELECT uid AS combo_uid, item_name AS combo_name FROM ${archived_records} WHERE kind = 'combo' AND is_latest
