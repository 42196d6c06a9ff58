-- uses: sound_lines
SELECT file_id, row_no, run_id, model_year,
       fields[list_position(header[1], 'REGION_NAME')] AS region_name,
       volumes[1] AS required_ml, volumes[2] AS limit_ml, volumes[3] AS abs_diff_ml,
       numbers[list_position(header[1], 'PROPORTION_%')] AS share_pct
FROM (SELECT *,
             [CASE WHEN regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                    AND isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) END
              FOR t IN [replace(fields[list_position(header[1], title)], ',', '')
                        FOR title IN ['TOT_WATER_REQ_ML', 'WATER_USE_LIMIT_ML', 'ABS_DIFF_ML']]]
                 AS volumes
      FROM sound_lines WHERE family = 'water')
