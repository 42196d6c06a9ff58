-- uses: reported_emissions
SELECT file_id, row_no, col_no, coalesce(gas, 'CO2') AS gas, run_id, model_year, sector, land_use,
       land_group, land_category, irrigation, source, tonnes * coalesce(weight, 1) AS tonnes
FROM reported_emissions LEFT JOIN gas_weights ON source_name = source
