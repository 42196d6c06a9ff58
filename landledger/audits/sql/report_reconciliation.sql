-- uses: shown_figures
WITH totals AS (
    SELECT run_id, model_year, report_file AS figure, sum(amount) AS total
    FROM shown_figures GROUP BY ALL
    UNION ALL
    SELECT run_id, model_year, field, CASE WHEN field LIKE 'Cost%' THEN -amount ELSE amount END
    FROM shown_figures WHERE report_file = 'production_4_rev_cost_all.csv'
), checks(report_file, basis) AS (
    SELECT stem || dimension || '_wide.csv', basis
    FROM (VALUES ('production_2_revenue_', 'Revenue (billion)'),
                 ('production_3_cost_', 'Cost (billion)')) kinds(stem, basis),
         unnest(['1_Irrigation', '2_Source', '3_Source_type', '4_Type', '5_crop_lvstk']) d(dimension)
    UNION ALL VALUES
        ('area_4_am_lu_area_wide.csv', 'area_3_am_total_area_wide.csv'),
        ('GHG_4_dry_irr_emission_Mt.csv', 'GHG_3_crop_lvstk_emission_Mt.csv'),
        ('GHG_5_category_emission_Mt.csv', 'GHG_3_crop_lvstk_emission_Mt.csv'),
        ('GHG_6_sources_emission_Mt.csv', 'GHG_3_crop_lvstk_emission_Mt.csv'),
        ('GHG_7_lu_lm_emission_Mt_wide.csv', 'GHG_4_dry_irr_emission_Mt.csv'),
        ('GHG_10_GHG_ag_man_df_wide_Mt.csv', 'GHG_11_GHG_ag_man_GHG_crop_lvstk_df_wide_Mt.csv'),
        ('GHG_12_GHG_ag_man_dry_irr_df_wide_Mt.csv', 'GHG_11_GHG_ag_man_GHG_crop_lvstk_df_wide_Mt.csv')
)
SELECT run_id, report_file, model_year, own.total, other.total AS expected,
       CASE WHEN own.total IS NULL OR expected IS NULL THEN 'one_sided'
            WHEN abs(own.total - expected) <= 1e-9 * (1 + abs(expected)) THEN 'match'
            ELSE 'mismatch' END AS status
FROM (FROM checks JOIN totals ON figure = report_file) own
FULL JOIN (FROM checks JOIN totals ON figure = basis) other USING (run_id, report_file, model_year)
WHERE own.total IS NOT NULL OR NOT starts_with(report_file, 'GHG_7')
