-- uses: csv_lines
WITH lines AS (
    SELECT *, first(fields) OVER (PARTITION BY file_id ORDER BY line_no) AS titles
    FROM csv_lines JOIN site_files USING (file_id)
    WHERE origin = 'site' AND page_keyword IS NULL AND file_path LIKE '%.csv'
    WINDOW whole AS (PARTITION BY file_id)
    QUALIFY NOT bool_or(is_open) OVER whole
        AND min(len(fields)) OVER whole = max(len(fields)) OVER whole
)
SELECT file_id, (line_no - 1)::INT AS line_no, field_no, site_id,
       left(string_split(file_path, '/')[-1], -4) AS report,
       CASE WHEN regexp_full_match(fields[1], '\d{4}') THEN fields[1]::INT END AS model_year,
       titles[field_no + 1] AS member, numbers[field_no + 1] AS cell_value
FROM (SELECT *, unnest(range(1, len(fields)))::INT AS field_no FROM lines WHERE line_no > 1)
WHERE cell_value IS NOT NULL
