-- uses: quantity_lines
SELECT file_id, row_no, side, run_id, model_year,
       upper(commodity[1]) || lower(commodity[2:]) AS commodity, quantity
FROM (SELECT *, 'after' AS side, prod_target AS quantity FROM quantity_lines
      UNION ALL
      SELECT * REPLACE (2010 AS model_year), 'before', prod_base FROM quantity_lines q
      QUALIFY rank() OVER (PARTITION BY run_id ORDER BY q.model_year, file_id) = 1)
