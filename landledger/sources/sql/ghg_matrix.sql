-- The emission feed without repeats, with sectors and null for missing numbers.
-- uses: named_sectors
SELECT c.* REPLACE (CASE WHEN isfinite(tonnes) THEN tonnes END AS tonnes),
       coalesce(sector, base_name) AS sector
FROM (SELECT DISTINCT * FROM ghg_cells) c LEFT JOIN named_sectors USING (base_name)
