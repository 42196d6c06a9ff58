-- uses: fact_ghg
SELECT run_id, model_year, gas, coalesce(sum(tonnes), 0) / 1e6 AS mt
FROM fact_ghg WHERE sector = 'Agricultural Landuse' GROUP BY ALL
