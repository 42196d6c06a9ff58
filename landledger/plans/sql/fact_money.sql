-- uses: money_matrix
SELECT file_id, row_no, col_no, run_id, model_year, money_kind, source, irrigation, money_type,
       replace(source || ' ' || money_type, 'Dairy Milk', 'Dairy') AS source_type, crop_lvstk, amount
FROM (SELECT file_id, min(m.row_no) AS row_no, col_no, run_id, model_year, money_kind,
             CASE WHEN land_group = 'Livestock' THEN report_label ELSE row_label END AS source,
             CASE WHEN land_group = 'Livestock' THEN NULL ELSE m.row_no END AS own_row,
             CASE WHEN land_group = 'Crop' THEN 'Crop' ELSE 'Livestock' END AS crop_lvstk,
             first(irrigation ORDER BY m.row_no) AS irrigation,
             replace(first(money_type ORDER BY m.row_no), 'Revenue', 'Crop') AS money_type,
             sum(CASE WHEN land_group = 'Livestock' THEN coalesce(amount, 0) ELSE amount END) AS amount
      FROM money_matrix m LEFT JOIN land_uses ON land_use = row_label
      WHERE m.row_no < n_rows AND col_no < n_cols
      GROUP BY ALL)
WHERE amount IS DISTINCT FROM 0
