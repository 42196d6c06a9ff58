-- uses: reported_emissions
SELECT run_id, (dense_rank() OVER (PARTITION BY run_id ORDER BY source))::INT AS series_no,
       (row_number() OVER (PARTITION BY run_id, source ORDER BY land_use))::INT AS point_no,
       source, land_use, sum(mt) AS mt
FROM (SELECT * FROM reported_emissions WHERE sector = 'Agricultural Landuse'
      QUALIFY model_year = max(model_year) OVER (PARTITION BY run_id))
WHERE source IS NOT NULL
GROUP BY run_id, source, land_use
