-- uses: switch_lines
SELECT file_id, row_no, side, run_id, model_year,
       regexp_extract(row_label, '(.*) \((.*)\)', 1) AS land_use,
       regexp_extract(row_label, '(.*) \((.*)\)', 2) AS management, area_km2
FROM (SELECT *, 'after' AS side, area_after AS area_km2 FROM switch_lines
      UNION ALL
      SELECT * REPLACE (2010 AS model_year), 'before', area_prior FROM switch_lines s
      QUALIFY rank() OVER (PARTITION BY run_id, base_name ORDER BY s.model_year, file_id) = 1)
WHERE regexp_matches(row_label, '(.*) \((.*)\)')
