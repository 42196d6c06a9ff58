-- uses: water_lines
WITH reported AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, region_name ORDER BY model_year) AS year_no,
           max(model_year) OVER (PARTITION BY run_id, region_name) AS last_year
    FROM (SELECT run_id, region_name, model_year, max(share_pct) AS share_pct FROM water_lines
          WHERE region_name IS NOT NULL AND share_pct IS NOT NULL GROUP BY ALL)
)
SELECT run_id, region_name, min(model_year) AS start_year, max(model_year) AS end_year,
       count(*) AS n_years, max(share_pct) AS peak_pct,
       first(model_year ORDER BY share_pct DESC, model_year) AS peak_year,
       max(model_year) = last_year AS still_open
FROM (SELECT *, year_no - row_number() OVER (PARTITION BY run_id, region_name ORDER BY model_year)
                    AS spell
      FROM reported WHERE share_pct > 100)
GROUP BY run_id, region_name, last_year, spell
