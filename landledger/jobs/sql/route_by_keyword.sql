-- uses: routed_files
SELECT page_id, site_id, page_keyword, count(data_file_id) AS n_files,
       coalesce(string_agg(file_path, '|' ORDER BY file_path), '') AS data_paths
FROM routed_files GROUP BY ALL
