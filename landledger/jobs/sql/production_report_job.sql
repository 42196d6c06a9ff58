-- uses: scan_yearly_csv, sound_lines
SELECT run_id, model_year, upper(label[1]) || lower(label[2:]) AS commodity,
       avg(quantity) / 1000 AS quantity_kt
FROM (SELECT *, value_after AS quantity FROM scan_yearly_csv
      UNION ALL
      SELECT * REPLACE (2010 AS model_year), value_before FROM scan_yearly_csv
      WHERE file_id IN (SELECT file_id FROM sound_lines WHERE is_first))
WHERE family = 'quantity' AND label IS NOT NULL AND quantity IS NOT NULL
GROUP BY ALL
