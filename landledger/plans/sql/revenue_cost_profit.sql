-- uses: money_matrix
WITH merged AS (
    SELECT file_id, col_no, run_id, model_year, money_kind,
           CASE WHEN land_group = 'Livestock' THEN report_label ELSE row_label END AS source,
           CASE WHEN land_group = 'Livestock' THEN NULL ELSE row_no END AS own_row,
           sum(CASE WHEN land_group = 'Livestock' THEN coalesce(amount, 0) ELSE amount END) AS amount
    FROM money_matrix LEFT JOIN land_uses ON land_use = row_label
    WHERE row_no < n_rows AND col_no < n_cols
    GROUP BY ALL
), sources AS (
    SELECT run_id, model_year, money_kind, source, coalesce(sum(amount), 0) / 1e9 AS billions
    FROM merged WHERE amount IS DISTINCT FROM 0 GROUP BY ALL
)
SELECT run_id, model_year, sum(r.billions) AS revenue_bn, 0 - sum(c.billions) AS cost_bn,
       revenue_bn + cost_bn AS profit_bn, 'Revenue' AS rev_color, 'Cost' AS cost_color
FROM sources r JOIN sources c USING (run_id, model_year, source)
WHERE r.money_kind = 'revenue' AND c.money_kind = 'cost'
GROUP BY run_id, model_year
