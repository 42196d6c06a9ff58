-- The files that belong to a family.
-- uses: file_catalog
SELECT *, CASE family WHEN 'ghg' THEN 3 WHEN 'revenue' THEN 2 WHEN 'cost' THEN 2 ELSE 1 END AS depth
FROM (SELECT c.*, written_at, file_text,
             CASE WHEN year_type = 'begin_end_year' THEN
                      CASE WHEN contains(base_name, 'crosstab-lumap') THEN 'transition' END
                  WHEN base_name = 'quantity_comparison' THEN 'quantity'
                  WHEN base_name LIKE 'revenue%' THEN 'revenue'
                  WHEN base_name LIKE 'cost%' THEN 'cost'
                  WHEN base_name = 'crosstab-lumap' THEN 'lumap'
                  WHEN base_name = 'crosstab-lmmap' THEN 'lmmap'
                  WHEN base_name LIKE 'switches%amstat%' THEN 'switches'
                  WHEN base_name LIKE 'GHG%' AND base_name <> 'GHG_emissions' THEN 'ghg'
                  WHEN base_name LIKE 'water%' THEN 'water' END AS family
      FROM file_catalog c JOIN run_files USING (file_id)
      WHERE model_year IS NOT NULL AND NOT contains(c.file_path, 'lucc_separate'))
WHERE family IS NOT NULL
