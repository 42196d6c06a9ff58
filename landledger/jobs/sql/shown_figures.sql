-- uses: production_report_job, money_report_job, area_report_job, transition_report_job
-- uses: ghg_report_job, water_report_job, raw_ghg_cells
WITH nets AS (
    SELECT run_id, model_year, sum(mt) AS net,
           sum(sum(mt)) OVER (PARTITION BY run_id ORDER BY model_year) AS so_far
    FROM ghg_report_job WHERE dimension = 'stated' GROUP BY run_id, model_year
), farming AS (
    SELECT *, coalesce(source_name, source_code) AS source,
           min(model_year) OVER (PARTITION BY run_id) AS first_year,
           max(model_year) OVER (PARTITION BY run_id) AS last_year
    FROM raw_ghg_cells JOIN land_uses ON land_use = row_label LEFT JOIN ghg_sources USING (source_code)
    WHERE sector = 'Agricultural Landuse' AND col_group IS DISTINCT FROM 'SUM'
      AND land_group IN ('Crop', 'Livestock')
), shown(run_id, report_file, amount, model_year, line, field) AS (
    SELECT run_id, 'production_1_quantity_df_wide.csv', quantity_kt, model_year, NULL, commodity
    FROM production_report_job
    UNION ALL
    SELECT run_id, coalesce(
               MAP {'revenue': 'production_2_revenue_', 'cost': 'production_3_cost_'}[report]
               || MAP {'irrigation': '1_Irrigation', 'source': '2_Source', 'source_type': '3_Source_type',
                       'type': '4_Type', 'crop_lvstk': '5_crop_lvstk'}[dimension] || '_wide.csv',
               'production_4_rev_cost_all.csv'), billions, model_year, NULL,
           member || CASE WHEN report = 'profit' THEN ' (billion)' ELSE '' END
    FROM money_report_job
    UNION ALL
    SELECT run_id, MAP {'land_use': 'area_1_total_area_wide.csv',
                        'irrigation': 'area_2_irrigation_area_wide.csv',
                        'management': 'area_3_am_total_area_wide.csv',
                        'managed_land_use': 'area_4_am_lu_area_wide.csv'}[report], area_km2,
           model_year, NULL, member
    FROM area_report_job
    UNION ALL
    SELECT run_id, unnest(['area_5_begin_end_area.html', 'area_6_begin_end_pct.html']),
           round_even(unnest([area_km2, share_pct]), 0), NULL, row_no::VARCHAR, col_no::VARCHAR
    FROM transition_report_job
    UNION ALL
    SELECT run_id, 'GHG_1_cunsum_emission_Mt.csv', unnest([net, so_far]), model_year, NULL,
           unnest(['Net_emission', 'Net_emission_cum'])
    FROM nets
    UNION ALL
    SELECT run_id, 'GHG_2_individual_emission_Mt.csv', net, model_year, NULL, 'Net emission'
    FROM nets
    UNION ALL
    SELECT run_id, coalesce(MAP {
               'Agricultural Landuse land_class': 'GHG_3_crop_lvstk_emission_Mt.csv',
               'Agricultural Landuse irrigation': 'GHG_4_dry_irr_emission_Mt.csv',
               'Agricultural Landuse gas': 'GHG_5_category_emission_Mt.csv',
               'Agricultural Landuse source': 'GHG_6_sources_emission_Mt.csv',
               'Non-Agricultural Landuse land_class': 'GHG_9_non_ag_crop_lvstk_emission_Mt.csv',
               'Agricultural Management gas': 'GHG_10_GHG_ag_man_df_wide_Mt.csv',
               'Agricultural Management land_class': 'GHG_11_GHG_ag_man_GHG_crop_lvstk_df_wide_Mt.csv',
               'Agricultural Management irrigation': 'GHG_12_GHG_ag_man_dry_irr_df_wide_Mt.csv'
           }[sector || ' ' || dimension], 'GHG_2_individual_emission_Mt.csv'), mt,
           model_year, NULL, CASE WHEN dimension = 'stated' THEN sector ELSE member END
    FROM ghg_report_job
    UNION ALL
    SELECT run_id, 'GHG_7_lu_lm_emission_Mt_wide.csv', coalesce(sum(tonnes), 0) / 1e6,
           model_year, irrigation || ' (' || model_year || ')', report_label
    FROM farming WHERE model_year IN (first_year, last_year) AND irrigation IS NOT NULL
    GROUP BY run_id, model_year, irrigation, report_label
    UNION ALL
    SELECT run_id, 'GHG_8_lu_source_emission_Mt.json', coalesce(sum(tonnes), 0) / 1e6,
           NULL, source, report_label
    FROM farming WHERE model_year = last_year AND source IS NOT NULL
    GROUP BY run_id, source, report_label
    UNION ALL
    SELECT run_id, unnest(['water_1_percent_to_limit.csv', 'water_2_volum_to_limit.csv']),
           unnest([share_pct, required_ml]), model_year, NULL, region_name
    FROM water_report_job
)
SELECT * REPLACE (coalesce(line, model_year::VARCHAR) AS line) FROM shown WHERE amount IS NOT NULL
