-- uses: reported_emissions
SELECT run_id, model_year, source, sum(mt) AS mt
FROM reported_emissions WHERE sector = 'Agricultural Landuse' AND source IS NOT NULL GROUP BY ALL
