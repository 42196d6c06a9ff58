-- uses: reported_emissions
SELECT run_id, model_year,
       (row_number() OVER (PARTITION BY run_id, model_year
                           ORDER BY round(tonnes, 2) DESC, land_use, source))::INT AS rank_no,
       land_use, source, tonnes / 1e6 AS mt,
       tonnes / sum(tonnes) OVER (PARTITION BY run_id, model_year) * 100 AS share_pct
FROM (SELECT run_id, model_year, land_use, source, sum(tonnes) AS tonnes FROM reported_emissions
      WHERE sector = 'Agricultural Landuse' AND source IS NOT NULL GROUP BY ALL)
WHERE tonnes > 0
QUALIFY rank_no <= 5
