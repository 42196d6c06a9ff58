WITH packed(origin, separator, label, file_id) AS (
    SELECT 'money_row', '-', row_label, file_id FROM money_cells
    UNION SELECT 'money_column', '=', irrigation || '=' || money_type, file_id FROM money_cells
    UNION SELECT 'area_row', ' - ', row_label, file_id FROM crosstab_cells
    UNION SELECT 'ghg_row', ' - ', row_label, file_id FROM ghg_cells
    UNION SELECT 'ghg_column', '+', irrigation || '+' || source_code, file_id FROM ghg_cells
)
SELECT origin, label, generate_subscripts(parts, 1)::INTEGER AS part_no, unnest(parts) AS part,
       len(parts)::INTEGER AS n_parts, n_files
FROM (SELECT origin, label, string_split(label, separator) AS parts, count(*) AS n_files
      FROM packed WHERE label IS NOT NULL GROUP BY ALL)
