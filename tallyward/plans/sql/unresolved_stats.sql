SELECT count(*) FILTER (kind = 'element') AS unresolved_elements,
    count(*) FILTER (kind = 'combo') AS unresolved_combos,
    count(*) FILTER (kind = 'unit') AS unresolved_units
FROM ${failed_lookups}
