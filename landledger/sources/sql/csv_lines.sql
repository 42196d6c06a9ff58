-- The fields of each non-empty line of run and site files, as text and as numbers.
-- uses: family_files
SELECT origin, file_id, line_no, is_open, fields,
       [CASE WHEN regexp_full_match(f, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
              AND isfinite(try_cast(f AS DOUBLE)) THEN try_cast(f AS DOUBLE) END
        FOR f IN fields] AS numbers
FROM (SELECT *, len(string_split(line, '"')) % 2 = 0 AS is_open,
             [nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
              FOR f IN regexp_extract_all(line || ',', '((?:[^",]|"[^"]*")*),', 1)] AS fields
      FROM (SELECT origin, file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
            FROM (SELECT origin, file_id,
                         [l FOR l IN regexp_split_to_array(
                             regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n') IF l <> ''] AS lines
                  FROM (SELECT 'run' AS origin, file_id, file_text FROM family_files
                        UNION ALL
                        SELECT 'site', file_id, file_text FROM site_files))))
