-- uses: newest_crosstabs
SELECT *, CASE WHEN land_use_km2 IS NULL OR irrigation_km2 IS NULL THEN 'one_sided'
               WHEN abs(land_use_km2 - irrigation_km2) <= 1.125 THEN 'agree'
               ELSE 'disagree' END AS status
FROM (SELECT run_id, model_year,
             sum(term) FILTER (base_name = 'crosstab-lumap') AS land_use_km2,
             sum(term) FILTER (base_name = 'crosstab-lmmap') AS irrigation_km2
      FROM (SELECT *, CASE WHEN row_no = n_rows AND coalesce(col_label, '') NOT IN ('Total', 'All')
                           THEN coalesce(area_km2, 0) ELSE 0 END AS term
            FROM newest_crosstabs WHERE base_name IN ('crosstab-lumap', 'crosstab-lmmap'))
      GROUP BY ALL)
