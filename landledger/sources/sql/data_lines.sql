-- The data lines of family files, broken or not, each with the header lines of its file.
-- uses: family_files, csv_lines
SELECT f.* EXCLUDE (file_text), l.fields, l.numbers, h.header,
       (row_number() OVER (PARTITION BY file_id ORDER BY line_no))::INT AS row_no,
       (count(*) OVER (PARTITION BY file_id))::INT AS n_rows
FROM family_files f
JOIN csv_lines l USING (file_id)
JOIN (SELECT file_id, list(fields ORDER BY line_no) AS header
      FROM csv_lines JOIN family_files USING (file_id)
      WHERE origin = 'run' AND line_no <= depth
      GROUP BY ALL) h USING (file_id)
WHERE origin = 'run' AND line_no > depth
  AND NOT (depth > 1 AND line_no = depth + 1 AND list_count(fields[2:]) = 0)
