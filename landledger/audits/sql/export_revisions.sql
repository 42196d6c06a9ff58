-- uses: quantity_lines, water_lines, crosstab_matrix
WITH items AS (
    SELECT run_id, model_year, input_name, year_type, file_id, written_at,
           list_append(labels, measure::VARCHAR) AS item, sum(amount) AS amount
    FROM (SELECT *, unnest(measures) AS amount, generate_subscripts(measures, 1) AS measure
          FROM (SELECT run_id, model_year, 'quantity' AS input_name, 'single_year' AS year_type, file_id,
                       written_at, [commodity] AS labels, [prod_base, prod_target] AS measures
                FROM quantity_lines
                UNION ALL
                SELECT run_id, model_year, 'water', 'single_year', file_id, written_at, [region_name],
                       [required_ml, limit_ml, abs_diff_ml, share_pct]
                FROM water_lines
                UNION ALL
                SELECT run_id, model_year, base_name, year_type, file_id, written_at,
                       [row_label, col_label], [area_km2]
                FROM crosstab_matrix))
    GROUP BY ALL
), pairs AS (
    SELECT DISTINCT run_id, model_year, input_name, year_type, file_id,
           first(file_id) OVER (PARTITION BY run_id, model_year, input_name, year_type
                                ORDER BY written_at DESC, file_id DESC) AS newest_file_id
    FROM items QUALIFY file_id <> newest_file_id
), compared AS (
    SELECT p.*, item, bool_or(i.file_id = p.file_id) AS in_old,
           bool_or(i.file_id = newest_file_id) AS in_new,
           max(amount) FILTER (i.file_id = p.file_id) AS old_amount,
           max(amount) FILTER (i.file_id = newest_file_id) AS new_amount
    FROM pairs p JOIN items i USING (run_id, model_year, input_name, year_type)
    WHERE i.file_id IN (p.file_id, newest_file_id)
    GROUP BY ALL
)
SELECT run_id, model_year, input_name, year_type, file_id, newest_file_id,
       count(*) FILTER (NOT in_old) AS n_added, count(*) FILTER (NOT in_new) AS n_removed,
       count(*) FILTER (in_old AND in_new AND old_amount IS DISTINCT FROM new_amount) AS n_changed,
       max(abs(new_amount - old_amount)) AS largest_change
FROM compared GROUP BY ALL
