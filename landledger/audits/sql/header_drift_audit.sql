WITH years AS (
    SELECT *, lag(model_year) OVER (PARTITION BY run_id, base_name ORDER BY model_year) AS previous_year
    FROM (SELECT DISTINCT run_id, base_name, model_year FROM ghg_cells)
    QUALIFY previous_year IS NOT NULL
), headers AS (
    SELECT DISTINCT run_id, base_name, model_year AS seen, irrigation, source_code FROM ghg_cells
    WHERE col_group IS DISTINCT FROM 'SUM' AND irrigation IS NOT NULL AND source_code IS NOT NULL
), sets AS (
    SELECT run_id, base_name, model_year, irrigation, source_code, previous_year, seen
    FROM years JOIN headers USING (run_id, base_name)
    WHERE seen IN (model_year, previous_year)
)
SELECT * EXCLUDE (seen), CASE WHEN bool_or(seen = model_year) THEN 'added' ELSE 'removed' END AS change
FROM sets GROUP BY ALL HAVING count(*) = 1
