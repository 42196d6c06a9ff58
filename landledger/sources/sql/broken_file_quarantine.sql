-- uses: family_files, csv_lines, data_lines
SELECT * FROM (
    SELECT file_id, run_id, model_year, family, file_path,
           CASE WHEN file_text IS NULL THEN 'unreadable'
                WHEN is_ragged THEN 'ragged'
                WHEN titles IS NULL THEN 'no_rows'
                WHEN NOT CASE family
                    WHEN 'quantity' THEN list_has_all(titles, [
                        'Commodity', 'Prod_base_year (tonnes, KL)', 'Prod_targ_year (tonnes, KL)'])
                    WHEN 'transition' THEN list_has_all(titles[2:], ['Total [km2]'])
                    WHEN 'switches' THEN list_has_all(titles[2:], [
                        'Area prior [ km2 ]', 'Area after [ km2 ]'])
                    WHEN 'water' THEN list_has_all(titles, [
                        'REGION_NAME', 'TOT_WATER_REQ_ML', 'WATER_USE_LIMIT_ML', 'ABS_DIFF_ML',
                        'PROPORTION_%'])
                    END THEN 'missing_column' END AS reason
    FROM family_files
    LEFT JOIN (SELECT file_id, bool_or(is_open) OR min(len(fields)) < max(len(fields)) AS is_ragged
               FROM csv_lines WHERE origin = 'run' GROUP BY file_id) USING (file_id)
    LEFT JOIN (SELECT file_id, header[1] AS titles FROM data_lines WHERE row_no = 1) USING (file_id))
WHERE reason IS NOT NULL
