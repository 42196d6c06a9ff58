-- The cells of unbroken emission files, named as in the feed.
-- uses: sound_cells, named_sectors
SELECT file_id, run_id, model_year, coalesce(sector, base_name) AS sector, row_label,
       header_1 AS col_group, header_2 AS irrigation, header_3 AS source_code, cell_value AS tonnes
FROM sound_cells LEFT JOIN named_sectors USING (base_name)
WHERE family = 'ghg'
