-- uses: fact_area_management, newest_crosstabs
SELECT *, CASE WHEN total_km2 > 0 THEN managed_km2 / total_km2 * 100 END AS adoption_pct
FROM (SELECT run_id, model_year, land_use, management, coalesce(sum(area_km2), 0) AS managed_km2
      FROM fact_area_management WHERE side = 'after' GROUP BY ALL)
LEFT JOIN (SELECT run_id, model_year, col_label AS land_use, sum(area_km2) AS total_km2
           FROM newest_crosstabs WHERE base_name = 'crosstab-lumap' AND row_no = n_rows GROUP BY ALL)
    USING (run_id, model_year, land_use)
