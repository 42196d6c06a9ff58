-- uses: scan_yearly_csv, sound_lines, sound_cells, named_sectors
WITH loaded AS (
    SELECT CASE family WHEN 'quantity' THEN 'quantity_rows' ELSE 'switch_rows' END AS table_name,
           file_id, run_id, model_year, label, value_after AS measure
    FROM scan_yearly_csv
    UNION ALL
    SELECT 'water_rows', file_id, run_id, model_year, fields[list_position(header[1], 'REGION_NAME')],
           numbers[list_position(header[1], 'PROPORTION_%')]
    FROM sound_lines WHERE family = 'water'
    UNION ALL
    SELECT CASE WHEN family IN ('revenue', 'cost') THEN 'money_cells'
                WHEN family = 'ghg' THEN 'ghg_cells' ELSE 'crosstab_cells' END,
           file_id, run_id, model_year, row_label, cell_value
    FROM sound_cells WHERE family NOT IN ('quantity', 'switches', 'water')
    UNION ALL
    SELECT 'fact_ghg', file_id, run_id, model_year, report_label, cell_value * coalesce(weight, 1)
    FROM sound_cells JOIN named_sectors USING (base_name) JOIN land_uses ON land_use = row_label
    LEFT JOIN ghg_sources s ON source_code = header_3
    LEFT JOIN gas_weights w ON w.source_name = coalesce(s.source_name, header_3)
    WHERE family = 'ghg' AND header_1 IS DISTINCT FROM 'SUM'
      AND (sector IN ('Agricultural Landuse', 'Agricultural Management')
               AND land_group IN ('Crop', 'Livestock')
           OR sector = 'Non-Agricultural Landuse' AND land_group = sector)
)
SELECT table_name, file_id, run_id, model_year, count(*) AS n_rows, count(DISTINCT label) AS n_labels,
       count(*) - count(measure) AS n_missing, coalesce(sum(abs(measure)), 0) AS abs_sum
FROM loaded GROUP BY ALL
