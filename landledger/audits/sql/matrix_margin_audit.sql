-- uses: money_matrix, crosstab_matrix
WITH cells AS (
    SELECT *, CASE WHEN row_no < n_rows AND col_no < n_cols THEN coalesce(stated, 0) ELSE 0 END AS term
    FROM (SELECT 'money' AS origin, file_id, row_no, col_no, run_id, model_year, n_rows, n_cols,
                 amount AS stated
          FROM money_matrix
          UNION ALL
          SELECT 'crosstab', file_id, row_no, col_no, run_id, model_year, n_rows, n_cols, area_km2
          FROM crosstab_matrix)
)
SELECT origin, file_id, row_no, col_no, run_id, model_year, stated,
       CASE WHEN row_no < n_rows THEN sum(term) OVER (PARTITION BY origin, file_id, row_no)
            WHEN col_no < n_cols THEN sum(term) OVER (PARTITION BY origin, file_id, col_no)
            ELSE sum(term) OVER (PARTITION BY origin, file_id) END AS computed
FROM cells
QUALIFY (row_no = n_rows OR col_no = n_cols) AND (stated IS NULL OR abs(stated - computed) > 0.125)
