-- uses: sound_lines
SELECT file_id, row_no, run_id, model_year, family,
       fields[list_position(header[1], 'Commodity')] AS label,
       numbers[list_position(header[1], 'Prod_base_year (tonnes, KL)')] AS value_before,
       numbers[list_position(header[1], 'Prod_targ_year (tonnes, KL)')] AS value_after
FROM sound_lines WHERE family = 'quantity'
UNION ALL
SELECT file_id, row_no, run_id, model_year, family, fields[1],
       numbers[1 + list_position(header[1][2:], 'Area prior [ km2 ]')],
       numbers[1 + list_position(header[1][2:], 'Area after [ km2 ]')]
FROM sound_lines WHERE family = 'switches'
