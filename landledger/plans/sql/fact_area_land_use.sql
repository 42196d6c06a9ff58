-- uses: fact_area_margins
SELECT file_id, side, run_id, model_year, report_label AS land_use, sum(area_km2) AS area_km2
FROM fact_area_margins JOIN land_uses ON land_uses.land_use = label
WHERE base_name = 'crosstab-lumap'
GROUP BY ALL
