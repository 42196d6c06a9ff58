-- uses: ghg_net_and_cumulative, revenue_cost_profit, water_lines
SELECT r.run_id, study, last_year, net_mt,
       CASE WHEN isfinite(ghg_target_mt) THEN net_mt <= ghg_target_mt END AS target_met,
       net_zero_year, profit_bn,
       CASE WHEN last_year IS NOT NULL THEN
           (SELECT count(DISTINCT region_name) FROM water_lines w
            WHERE w.run_id = r.run_id AND w.model_year = last_year AND share_pct > 100)
       END AS regions_over_limit
FROM scenario_runs r
LEFT JOIN (SELECT run_id, max(model_year) AS last_year, arg_max(net_mt, model_year) AS net_mt,
                  min(model_year) FILTER (net_mt <= 0) AS net_zero_year
           FROM ghg_net_and_cumulative GROUP BY ALL) USING (run_id)
LEFT JOIN revenue_cost_profit p ON p.run_id = r.run_id AND p.model_year = last_year
