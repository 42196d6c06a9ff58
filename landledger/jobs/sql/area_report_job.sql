-- uses: sound_cells, sound_lines, scan_yearly_csv
WITH margins AS (
    SELECT file_id, 'after' AS side, run_id, model_year, family, header_1 AS label, cell_value
    FROM sound_cells WHERE row_no = n_rows
    UNION ALL
    SELECT file_id, 'before', run_id, 2010, family, row_label, cell_value
    FROM sound_cells WHERE col_no = n_cols AND is_first
), switches AS (
    SELECT run_id, model_year, family, label, value_after AS area FROM scan_yearly_csv
    UNION ALL
    SELECT run_id, 2010, family, label, value_before FROM scan_yearly_csv
    WHERE file_id IN (SELECT file_id FROM sound_lines WHERE is_first)
)
SELECT run_id, CASE family WHEN 'lumap' THEN 'land_use' ELSE 'irrigation' END AS report, model_year,
       CASE WHEN family = 'lumap' THEN report_label
            WHEN label = '0' THEN 'Dry' WHEN label = '1' THEN 'Irrigated' ELSE label END AS member,
       CASE WHEN count(DISTINCT (file_id, side)) = 1 THEN sum(cell_value) END AS area_km2
FROM margins LEFT JOIN land_uses ON land_use = label
WHERE family IN ('lumap', 'lmmap') AND label NOT IN ('Total', 'All') AND member IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT run_id, report, model_year, member, coalesce(sum(area), 0)
FROM (SELECT *, unnest(['managed_land_use', 'management']) AS report,
             unnest([regexp_extract(label, '(.*) \((.*)\)', 1),
                     regexp_extract(label, '(.*) \((.*)\)', 2)]) AS member
      FROM switches WHERE family = 'switches' AND regexp_matches(label, '(.*) \((.*)\)'))
GROUP BY ALL
