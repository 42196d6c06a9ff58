-- uses: production_by_commodity
SELECT run_id, commodity, count(*) AS n_years, slope AS slope_kt, max(model_year) + 10 AS forecast_year,
       intercept + slope * forecast_year AS forecast_kt,
       sqrt(avg((quantity_kt - intercept - slope * model_year) ** 2)) AS rmse_kt
FROM production_by_commodity
JOIN (SELECT run_id, commodity, regr_slope(quantity_kt, model_year) AS slope,
             regr_intercept(quantity_kt, model_year) AS intercept
      FROM production_by_commodity GROUP BY ALL HAVING count(*) >= 3) USING (run_id, commodity)
GROUP BY run_id, commodity, slope, intercept
