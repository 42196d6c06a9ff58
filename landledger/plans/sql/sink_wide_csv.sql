-- uses: quantity_lines
WITH means AS (
    SELECT run_id, model_year, commodity AS member, avg(prod_target) AS quantity
    FROM quantity_lines WHERE commodity <> '' AND prod_target IS NOT NULL GROUP BY ALL
)
SELECT run_id,
       (dense_rank() OVER (PARTITION BY run_id ORDER BY model_year))::INT AS line_no,
       (dense_rank() OVER (PARTITION BY run_id ORDER BY member))::INT AS field_no,
       model_year, member, quantity
FROM (SELECT DISTINCT run_id, model_year FROM means)
JOIN (SELECT DISTINCT run_id, member FROM means) USING (run_id)
LEFT JOIN means USING (run_id, model_year, member)
