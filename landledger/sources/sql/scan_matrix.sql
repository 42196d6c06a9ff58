-- uses: sound_cells
SELECT file_id, row_no, col_no, run_id, model_year, n_rows, n_cols, row_label,
       header_1 AS col_label, cell_value
FROM sound_cells WHERE family IN ('lumap', 'lmmap', 'transition')
