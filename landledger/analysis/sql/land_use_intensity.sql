-- uses: area_by_land_use, money_matrix, ghg_matrix
SELECT run_id, model_year, land_use, area_km2, profit / area_km2 AS profit_per_km2,
       tonnes / area_km2 AS tonnes_per_km2
FROM area_by_land_use
LEFT JOIN (SELECT run_id, model_year, report_label AS land_use,
                  coalesce(sum(amount) FILTER (money_kind = 'revenue'), 0)
                      - coalesce(sum(amount) FILTER (money_kind = 'cost'), 0) AS profit
           FROM money_matrix JOIN land_uses l ON l.land_use = row_label
           WHERE row_no < n_rows AND col_no < n_cols
           GROUP BY ALL) USING (run_id, model_year, land_use)
LEFT JOIN (SELECT run_id, model_year, report_label AS land_use, coalesce(sum(tonnes), 0) AS tonnes
           FROM ghg_matrix JOIN land_uses l ON l.land_use = row_label
           WHERE col_group IS DISTINCT FROM 'SUM' AND sector IN (
               'Agricultural Landuse', 'Agricultural Management', 'Non-Agricultural Landuse')
           GROUP BY ALL) USING (run_id, model_year, land_use)
WHERE area_km2 > 0
