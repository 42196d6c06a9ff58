-- uses: sound_cells
WITH merged AS (
    SELECT file_id, col_no, run_id, model_year, family AS report, header_1 AS irrigation,
           replace(header_2, 'Revenue', 'Crop') AS money_type,
           CASE WHEN land_group = 'Livestock' THEN report_label ELSE row_label END AS source,
           CASE WHEN land_group = 'Livestock' THEN NULL ELSE row_no END AS own_row,
           CASE WHEN land_group = 'Crop' THEN 'Crop' ELSE 'Livestock' END AS crop_lvstk,
           sum(CASE WHEN land_group = 'Livestock' THEN coalesce(cell_value, 0) ELSE cell_value END)
               AS amount
    FROM sound_cells LEFT JOIN land_uses ON land_use = row_label
    WHERE family IN ('revenue', 'cost') AND row_no < n_rows AND col_no < n_cols
    GROUP BY ALL
), breakdowns AS (
    SELECT run_id, model_year, report, dimension, member, coalesce(sum(amount), 0) / 1e9 AS billions
    FROM (SELECT *, unnest(['irrigation', 'type', 'source', 'source_type', 'crop_lvstk']) AS dimension,
                 unnest([irrigation, money_type, source,
                         replace(source || ' ' || money_type, 'Dairy Milk', 'Dairy'), crop_lvstk])
                     AS member
          FROM merged WHERE amount IS DISTINCT FROM 0)
    WHERE member IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM breakdowns
UNION ALL
SELECT run_id, model_year, 'profit', 'total', unnest(['Revenue', 'Cost', 'Profit']),
       unnest([revenue, 0 - cost, revenue - cost])
FROM (SELECT run_id, model_year, sum(r.billions) AS revenue, sum(c.billions) AS cost
      FROM breakdowns r JOIN breakdowns c USING (run_id, model_year, dimension, member)
      WHERE dimension = 'source' AND r.report = 'revenue' AND c.report = 'cost'
      GROUP BY ALL)
