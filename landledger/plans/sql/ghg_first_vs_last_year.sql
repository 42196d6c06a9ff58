-- uses: reported_emissions
SELECT run_id, model_year, irrigation, land_use,
       irrigation || ' (' || model_year || ')' AS period_label, sum(mt) AS mt
FROM (SELECT * FROM reported_emissions WHERE sector = 'Agricultural Landuse'
      WINDOW run AS (PARTITION BY run_id)
      QUALIFY model_year IN (min(model_year) OVER run, max(model_year) OVER run))
WHERE irrigation IS NOT NULL
GROUP BY ALL
