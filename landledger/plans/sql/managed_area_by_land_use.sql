-- uses: fact_area_management
SELECT run_id, model_year, land_use, coalesce(sum(area_km2), 0) AS area_km2
FROM fact_area_management GROUP BY ALL
