-- uses: newest_crosstabs
WITH cells AS (
    SELECT * FROM newest_crosstabs WHERE base_name = 'crosstab-lumap'
), years AS (
    SELECT *, lag(model_year) OVER (PARTITION BY run_id ORDER BY model_year) AS previous_year
    FROM (SELECT DISTINCT run_id, model_year FROM cells)
    QUALIFY previous_year IS NOT NULL
), closing AS (
    SELECT y.*, col_label AS label, sum(area_km2) AS closing_km2
    FROM years y JOIN cells c ON c.run_id = y.run_id AND c.model_year = y.previous_year
    WHERE row_no = n_rows GROUP BY ALL
), opening AS (
    SELECT y.*, row_label AS label, sum(area_km2) AS opening_km2
    FROM years y JOIN cells USING (run_id, model_year)
    WHERE col_no = n_cols GROUP BY ALL
)
SELECT run_id, model_year, label, previous_year, closing_km2, opening_km2
FROM closing FULL JOIN opening USING (run_id, model_year, previous_year, label)
WHERE label NOT IN ('Total', 'All')
  AND ((closing_km2 IS NULL) <> (opening_km2 IS NULL) OR abs(closing_km2 - opening_km2) > 0.125)
