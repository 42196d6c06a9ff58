-- uses: reported_emissions, area_by_land_use
SELECT run_id, land_use, y[1] AS first_year, y[-1] AS last_year, e[-1] - e[1] AS change_mt,
       (a[-1] - a[1]) * (e[1] / a[1] + e[-1] / a[-1]) / 2 AS area_effect_mt,
       (e[-1] / a[-1] - e[1] / a[1]) * (a[1] + a[-1]) / 2 AS intensity_effect_mt
FROM (SELECT run_id, land_use, list(model_year ORDER BY model_year) AS y,
             list(mt ORDER BY model_year) AS e, list(area_km2 ORDER BY model_year) AS a
      FROM (SELECT run_id, model_year, land_use, sum(mt) AS mt
            FROM reported_emissions WHERE sector = 'Agricultural Landuse' GROUP BY ALL)
      JOIN area_by_land_use USING (run_id, model_year, land_use)
      WHERE area_km2 > 0 GROUP BY ALL HAVING count(*) > 1)
