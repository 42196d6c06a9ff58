-- uses: file_catalog
SELECT * FROM file_catalog
WHERE year_type = 'single_year'
  AND category IN ('quantity', 'revenue', 'cost', 'cross_table', 'GHG', 'water')
