-- uses: fact_quantity
SELECT run_id, model_year, commodity, avg(quantity) / 1000 AS quantity_kt
FROM fact_quantity
WHERE commodity IS NOT NULL AND quantity IS NOT NULL
GROUP BY ALL
