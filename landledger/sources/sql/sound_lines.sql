-- The data lines of unbroken files. is_first marks the first file per run, family and base name.
-- uses: data_lines, broken_file_quarantine
SELECT *, file_path = min(file_path) OVER (PARTITION BY run_id, family, base_name) AS is_first
FROM data_lines ANTI JOIN broken_file_quarantine USING (file_id)
