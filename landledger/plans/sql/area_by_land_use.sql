-- uses: fact_area_margins
SELECT run_id, model_year, report_label AS land_use, count(DISTINCT (file_id, side)) AS n_margins,
       CASE WHEN n_margins = 1 THEN sum(area_km2) END AS area_km2
FROM fact_area_margins JOIN land_uses ON land_uses.land_use = label
WHERE base_name = 'crosstab-lumap'
GROUP BY run_id, model_year, report_label
