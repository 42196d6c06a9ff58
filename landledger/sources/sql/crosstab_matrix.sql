-- The crosstab feed without repeats, with each file's extent and null for missing numbers.
SELECT * REPLACE (CASE WHEN isfinite(area_km2) THEN area_km2 END AS area_km2),
       max(row_no) OVER (PARTITION BY file_id) AS n_rows,
       max(col_no) OVER (PARTITION BY file_id) AS n_cols
FROM (SELECT DISTINCT * FROM crosstab_cells)
