-- uses: fact_area_margins
SELECT run_id, model_year,
       CASE WHEN count_if(label = '0') = 1 THEN max(area_km2) FILTER (label = '0') END AS dry_km2,
       CASE WHEN count_if(label = '1') = 1 THEN max(area_km2) FILTER (label = '1') END AS irrigated_km2,
       count_if(label = '0') > 1 OR count_if(label = '1') > 1 AS conflict
FROM fact_area_margins
WHERE base_name = 'crosstab-lmmap' AND label IN ('0', '1')
GROUP BY run_id, model_year
