-- The winning entry of each observation.
SELECT *,
    count(*) OVER observation AS row_count,
    min(received_on) OVER observation AS first_received,
    max(received_on) OVER observation AS last_received
FROM ${placed_rows}
WINDOW observation AS (PARTITION BY element_uid, period_code, unit_uid, combo_uid, attribute_uid)
QUALIFY row_number() OVER (observation ORDER BY updated_at DESC NULLS LAST, raw_value DESC NULLS LAST) = 1
