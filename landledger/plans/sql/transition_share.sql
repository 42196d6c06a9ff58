-- uses: fact_transition
SELECT run_id, row_no, col_no, from_label, to_label, share_pct,
       (share_pct - min(share_pct) OVER line)
           / coalesce(nullif(max(share_pct) OVER line - min(share_pct) OVER line, 0), 1) AS heat,
       format('{:,}%', round_even(share_pct, 0)::HUGEINT) AS display
FROM fact_transition
WINDOW line AS (PARTITION BY run_id, row_no)
