-- uses: fact_ghg
SELECT run_id, model_year, gas AS management, coalesce(sum(tonnes), 0) / 1e6 AS mt
FROM fact_ghg WHERE sector = 'Agricultural Management' GROUP BY ALL
