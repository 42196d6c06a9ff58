-- uses: input_counts
SELECT run_id, model_year, input_name,
       CASE WHEN n_files = 0 THEN 'absent' ELSE 'doubled' END AS problem, n_files
FROM input_counts
WHERE needed AND n_files = 0 OR n_files > 1 AND input_name IN ('quantity', 'lumap', 'lmmap', 'water')
