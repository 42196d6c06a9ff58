SELECT run_id, feed, min(model_year) AS first_year, max(model_year) AS last_year,
       last_year < max(last_year) OVER (PARTITION BY run_id) AS ends_early
FROM (SELECT run_id, model_year, 'quantity_rows' AS feed FROM quantity_rows
      UNION ALL SELECT run_id, model_year, 'switch_rows' FROM switch_rows
      UNION ALL SELECT run_id, model_year, 'water_rows' FROM water_rows
      UNION ALL SELECT run_id, model_year, 'money_cells' FROM money_cells
      UNION ALL SELECT run_id, model_year, 'crosstab_cells' FROM crosstab_cells
      UNION ALL SELECT run_id, model_year, 'ghg_cells' FROM ghg_cells)
GROUP BY run_id, feed
