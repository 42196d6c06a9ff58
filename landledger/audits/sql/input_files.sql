-- The yearly family files, by the name of the input that they supply.
-- uses: family_files, named_sectors
SELECT run_id, model_year, written_at, file_path,
       CASE WHEN family = 'ghg' THEN coalesce(sector, base_name) ELSE family END AS input_name,
       family IN ('revenue', 'cost') OR sector IS NOT NULL AS may_be_tiled
FROM family_files LEFT JOIN named_sectors USING (base_name)
WHERE family <> 'transition'
