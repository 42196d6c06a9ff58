-- uses: raw_ghg_cells
WITH detail AS (
    SELECT *, coalesce(source_name, source_code) AS source,
           sector <> 'Non-Agricultural Landuse' AS is_farming
    FROM raw_ghg_cells
    JOIN land_uses ON land_use = row_label
    LEFT JOIN ghg_sources USING (source_code)
    WHERE col_group IS DISTINCT FROM 'SUM'
      AND (sector IN ('Agricultural Landuse', 'Agricultural Management')
               AND land_group IN ('Crop', 'Livestock')
           OR sector = 'Non-Agricultural Landuse' AND land_group = sector)
)
SELECT run_id, model_year, sector, dimension, member, coalesce(sum(tonnes), 0) / 1e6 AS mt
FROM (SELECT run_id, model_year, sector, 'stated' AS dimension, 'total' AS member, tonnes
      FROM raw_ghg_cells WHERE row_label = 'SUM' AND col_group = 'SUM'
      UNION ALL
      SELECT run_id, model_year, sector, 'land_class',
             concat_ws(' - ', land_group, nullif(land_category, land_group)), tonnes
      FROM detail
      UNION ALL
      SELECT run_id, model_year, sector, 'irrigation', irrigation, tonnes FROM detail WHERE is_farming
      UNION ALL
      SELECT run_id, model_year, sector, 'source', source, tonnes
      FROM detail WHERE sector = 'Agricultural Landuse'
      UNION ALL
      SELECT run_id, model_year, sector, 'gas', coalesce(gas, 'CO2'), tonnes * coalesce(weight, 1)
      FROM detail LEFT JOIN gas_weights w ON w.source_name = source WHERE is_farming)
WHERE member IS NOT NULL
GROUP BY ALL
