-- uses: crosstab_matrix
WITH yearly AS (
    SELECT *, rank() OVER (PARTITION BY run_id, base_name ORDER BY model_year, file_id) AS file_rank
    FROM crosstab_matrix
    WHERE year_type = 'single_year' AND base_name IN ('crosstab-lumap', 'crosstab-lmmap')
)
SELECT * FROM (
    SELECT file_id, 'after' AS side, col_no AS label_no, run_id, model_year, base_name,
           col_label AS label, area_km2
    FROM yearly WHERE row_no = n_rows
    UNION ALL
    SELECT file_id, 'before', row_no, run_id, 2010, base_name, row_label, area_km2
    FROM yearly WHERE col_no = n_cols AND file_rank = 1)
WHERE coalesce(label, '') NOT IN ('Total', 'All')
