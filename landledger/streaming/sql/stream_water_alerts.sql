-- uses: water_lines
SELECT run_id, model_year, region_name, share_pct, file_id, written_at
FROM water_lines WHERE region_name IS NOT NULL AND share_pct IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, model_year, region_name
                           ORDER BY written_at DESC, file_id DESC, row_no DESC) = 1
    AND share_pct > 100
