-- uses: money_matrix, ghg_matrix
WITH detail AS (
    SELECT * FROM ghg_matrix
    WHERE row_label IS DISTINCT FROM 'SUM' AND col_group IS DISTINCT FROM 'SUM'
), used AS (
    SELECT 'money_row' AS origin, row_label AS label, run_id, amount AS stake
    FROM money_matrix WHERE row_no < n_rows AND col_no < n_cols
    UNION ALL SELECT 'ghg_row', row_label, run_id, tonnes FROM detail
    UNION ALL SELECT 'ghg_source', source_code, run_id, tonnes FROM detail
), known AS (
    SELECT unnest(['money_row', 'ghg_row']) AS origin, land_use AS label FROM land_uses
    UNION ALL SELECT 'ghg_source', source_code FROM ghg_sources
)
SELECT *, (SELECT min(k.label) FROM known k
           WHERE k.origin = u.origin
             AND lower(trim(k.label, ' ')) = lower(trim(u.label, ' '))) AS suggestion
FROM (SELECT origin, label, count(*) AS n_cells, count(DISTINCT run_id) AS n_runs,
             coalesce(sum(abs(stake)), 0) AS abs_total
      FROM used ANTI JOIN known USING (origin, label)
      WHERE label IS NOT NULL GROUP BY ALL) u
