-- The cells of the newest export of each yearly crosstab.
-- uses: crosstab_matrix
SELECT * FROM crosstab_matrix WHERE year_type = 'single_year'
QUALIFY rank() OVER (PARTITION BY run_id, model_year, base_name
                     ORDER BY written_at DESC, file_id DESC) = 1
