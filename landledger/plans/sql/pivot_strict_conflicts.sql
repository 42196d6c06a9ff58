-- uses: water_lines
SELECT run_id, model_year, region_name, count(*) AS n_lines, count(DISTINCT file_id) AS n_files,
       last(file_id ORDER BY written_at, file_id) AS newest_file_id,
       count(DISTINCT coalesce(share_pct, 'NaN'::DOUBLE)) > 1 AS shares_differ
FROM water_lines WHERE region_name IS NOT NULL GROUP BY ALL HAVING count(*) > 1
