-- uses: area_by_land_use
SELECT study, land_use, count(*) AS n_runs, count(*) FILTER (change > 0) AS n_growing,
       count(*) FILTER (change < 0) AS n_shrinking, avg(change) AS mean_change_km2,
       CASE WHEN 5 * n_growing >= 4 * n_runs THEN 'grows'
            WHEN 5 * n_shrinking >= 4 * n_runs THEN 'shrinks' ELSE 'mixed' END AS verdict
FROM (SELECT run_id, land_use, b.area_km2 - a.area_km2 AS change
      FROM area_by_land_use a JOIN area_by_land_use b USING (run_id, land_use)
      WHERE a.model_year = 2010 AND b.model_year = 2050)
JOIN scenario_runs USING (run_id)
WHERE study IS NOT NULL AND change IS NOT NULL
GROUP BY study, land_use
