-- uses: water_lines
SELECT run_id, model_year, region_name, count(*) AS n_lines,
       CASE WHEN count(*) = 1 THEN max(share_pct) END AS share_pct
FROM water_lines WHERE region_name IS NOT NULL GROUP BY ALL
