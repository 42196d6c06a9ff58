-- uses: crosstab_matrix
WITH chosen AS (
    SELECT * FROM crosstab_matrix
    WHERE year_type = 'begin_end_year' AND contains(base_name, 'crosstab-lumap')
    QUALIFY rank() OVER (PARTITION BY run_id ORDER BY model_year, file_id) = 1
), totals AS (
    SELECT file_id, row_no, area_km2 AS total FROM chosen WHERE col_label = 'Total [km2]'
    QUALIFY row_number() OVER (PARTITION BY file_id, row_no ORDER BY col_no) = 1
)
SELECT file_id, run_id, row_no, col_no, row_label AS from_label, col_label AS to_label, area_km2,
       coalesce(area_km2 / nullif(total, 0) * 100, 0) AS share_pct
FROM chosen LEFT JOIN totals USING (file_id, row_no)
WHERE row_no < n_rows AND col_no < n_cols
