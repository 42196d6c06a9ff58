-- The value cells of unbroken files.
-- uses: sound_lines
SELECT * EXCLUDE (fields, numbers, header), (len(fields) - 1)::INT AS n_cols, fields[1] AS row_label,
       header[1][col_no + 1] AS header_1, header[2][col_no + 1] AS header_2,
       header[3][col_no + 1] AS header_3, numbers[col_no + 1] AS cell_value
FROM (SELECT *, unnest(range(1, len(fields)))::INT AS col_no FROM sound_lines)
