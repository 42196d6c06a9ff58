-- uses: crosstab_matrix
SELECT file_id, side, coalesce(land_group, 'Unknown') AS land_group, run_id, model_year,
       count(*) AS n_labels, coalesce(sum(area_km2), 0) AS area_km2
FROM (SELECT *, 'before' AS side, row_label AS label FROM crosstab_matrix WHERE col_no = n_cols
      UNION ALL
      SELECT *, 'after', col_label FROM crosstab_matrix WHERE row_no = n_rows)
LEFT JOIN land_uses ON land_use = label
WHERE base_name = 'crosstab-lumap' AND year_type = 'single_year'
  AND coalesce(label, '') NOT IN ('Total', 'All')
GROUP BY ALL
