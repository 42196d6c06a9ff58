-- uses: reported_emissions
SELECT run_id, model_year, land_group, sum(mt) AS mt
FROM reported_emissions WHERE sector = 'Non-Agricultural Landuse' GROUP BY ALL
