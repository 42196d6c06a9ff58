-- uses: crosstab_matrix
SELECT file_id, col_no - 1 AS x, n_rows - row_no AS y, run_id, model_year, area_km2
FROM crosstab_matrix
WHERE contains(base_name, 'crosstab-lumap') AND row_no < n_rows AND col_no < n_cols
