-- The cells where the total row meets the total column.
-- uses: ghg_matrix
SELECT * FROM ghg_matrix WHERE row_label = 'SUM' AND col_group = 'SUM'
