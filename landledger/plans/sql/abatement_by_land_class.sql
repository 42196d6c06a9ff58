-- uses: reported_emissions
SELECT run_id, model_year, land_class, sum(mt) AS mt
FROM reported_emissions WHERE sector = 'Agricultural Management' GROUP BY ALL
