-- One row per item of each program's list of elements.
SELECT program_uid, health_area, country AS country_name, unnest(element_uids) AS element_uid FROM health_programs
