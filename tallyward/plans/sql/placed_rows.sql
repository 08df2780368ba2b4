-- Typed entries with their place in the organisation tree.
SELECT * FROM ${typed_rows} LEFT JOIN ${unit_places} USING (unit_uid)
