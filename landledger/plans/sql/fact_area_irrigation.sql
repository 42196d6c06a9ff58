-- uses: fact_area_margins
SELECT file_id, side, label_no, run_id, model_year,
       CASE label WHEN '0' THEN 'Dry' WHEN '1' THEN 'Irrigated' ELSE label END AS irrigation, area_km2
FROM fact_area_margins
WHERE base_name = 'crosstab-lmmap'
