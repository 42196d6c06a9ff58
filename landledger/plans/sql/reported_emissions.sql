-- The detail cells that reports keep, with their land use described and their source named.
-- uses: ghg_matrix
SELECT file_id, row_no, col_no, run_id, model_year, sector, report_label AS land_use, land_group,
       land_category, irrigation, coalesce(source_name, source_code) AS source, tonnes,
       coalesce(tonnes, 0) / 1e6 AS mt,
       CASE WHEN land_group = land_category THEN land_group
            ELSE land_group || ' - ' || land_category END AS land_class
FROM ghg_matrix
JOIN land_uses ON land_uses.land_use = row_label
LEFT JOIN ghg_sources USING (source_code)
WHERE col_group IS DISTINCT FROM 'SUM'
  AND (sector IN ('Agricultural Landuse', 'Agricultural Management')
           AND land_group IN ('Crop', 'Livestock')
       OR sector = 'Non-Agricultural Landuse' AND land_group = sector)
