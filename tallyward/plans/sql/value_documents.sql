-- Value exports with their parsed content, null if they are not a JSON object.
SELECT *, CASE WHEN json_type(TRY_CAST(json_text AS JSON)) = 'OBJECT' THEN TRY_CAST(json_text AS JSON) END AS document
FROM value_files
