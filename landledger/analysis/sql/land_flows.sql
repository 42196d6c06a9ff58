-- The positive area going from one label to another in each year's newest land-use crosstab.
-- uses: newest_crosstabs
SELECT run_id, model_year, row_label AS from_label, col_label AS to_label, sum(area_km2) AS area_km2,
       sum(area_km2) / sum(sum(area_km2)) OVER (PARTITION BY run_id, model_year, row_label) AS share
FROM newest_crosstabs
WHERE base_name = 'crosstab-lumap' AND row_no < n_rows AND col_no < n_cols
  AND row_label IS NOT NULL AND col_label IS NOT NULL AND area_km2 > 0
GROUP BY run_id, model_year, row_label, col_label
