-- uses: sound_cells
SELECT file_id, row_no, col_no, run_id, model_year, family, row_label,
       header_1, header_2, header_3, cell_value
FROM sound_cells WHERE family IN ('revenue', 'cost', 'ghg')
