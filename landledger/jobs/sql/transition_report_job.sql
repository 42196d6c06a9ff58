-- uses: sound_cells
WITH chosen AS (
    SELECT * FROM sound_cells WHERE family = 'transition'
    QUALIFY file_path = min(file_path) OVER (PARTITION BY run_id)
), totals AS (
    SELECT file_id, row_no, cell_value AS total FROM chosen WHERE header_1 = 'Total [km2]'
    QUALIFY row_number() OVER (PARTITION BY file_id, row_no ORDER BY col_no) = 1
)
SELECT run_id, row_no, col_no, row_label AS from_label, header_1 AS to_label, cell_value AS area_km2,
       coalesce(cell_value / nullif(total, 0) * 100, 0) AS share_pct,
       format('{:,}', round_even(cell_value, 0)::HUGEINT) AS area_text,
       format('{:,}%', round_even(share_pct, 0)::HUGEINT) AS share_text
FROM chosen LEFT JOIN totals USING (file_id, row_no)
WHERE row_no < n_rows AND col_no < n_cols
