WITH early_files AS (SELECT * FROM value_files WHERE received_on < DATE '2025-05-01')
SELECT 1 AS run_no, * FROM (WITH value_files AS (FROM early_files) FROM ${run_figures})
UNION ALL
SELECT 2, * FROM ${run_figures}
