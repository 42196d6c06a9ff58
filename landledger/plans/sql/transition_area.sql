-- uses: fact_transition
SELECT run_id, row_no, col_no, from_label, to_label, area_km2,
       (area_km2 - min(area_km2) OVER line)
           / coalesce(nullif(max(area_km2) OVER line - min(area_km2) OVER line, 0), 1) AS heat,
       format('{:,}', round_even(area_km2, 0)::HUGEINT) AS display
FROM fact_transition
WINDOW line AS (PARTITION BY run_id, row_no)
