-- uses: fact_money, production_by_commodity
SELECT run_id, model_year, commodity, dollars_per_unit,
       100 * dollars_per_unit / nullif(first(dollars_per_unit IGNORE NULLS) OVER (
           PARTITION BY run_id, commodity ORDER BY model_year), 0) AS index_pct
FROM (SELECT p.run_id, p.model_year, commodity, sum(amount) / (quantity_kt * 1000) AS dollars_per_unit
      FROM production_by_commodity p
      LEFT JOIN fact_money m ON m.run_id = p.run_id AND m.model_year = p.model_year
          AND money_kind = 'revenue'
          AND list_contains([upper(name[1]) || lower(name[2:]) FOR name IN
                  CASE WHEN money_type = 'Crop' THEN [source]
                       ELSE [source || ' ' || money_type, source_type] END], commodity)
      WHERE quantity_kt > 0
      GROUP BY p.run_id, p.model_year, commodity, quantity_kt)
