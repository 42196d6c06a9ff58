-- uses: water_lines
SELECT run_id, model_year, region_name, count(*) AS n_lines,
       CASE WHEN count(*) = 1 THEN max(required_ml) END AS required_ml,
       CASE WHEN count(*) = 1 THEN max(limit_ml) END AS limit_ml,
       CASE WHEN count(*) = 1 THEN max(abs_diff_ml) END AS abs_diff_ml
FROM water_lines WHERE region_name IS NOT NULL GROUP BY ALL
