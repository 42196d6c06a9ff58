-- uses: ghg_net_and_cumulative, revenue_cost_profit
WITH outcomes AS (
    SELECT * FROM ghg_net_and_cumulative JOIN revenue_cost_profit USING (run_id, model_year)
)
SELECT r.run_id, own.model_year, baseline_run_id, base.net_mt - own.net_mt AS avoided_mt,
       base.profit_bn - own.profit_bn AS forgone_bn,
       CASE WHEN avoided_mt > 0.001 THEN 1000 * forgone_bn / avoided_mt END AS dollars_per_tonne
FROM scenario_runs r
JOIN outcomes own ON own.run_id = r.run_id
JOIN outcomes base ON base.run_id = baseline_run_id AND base.model_year = own.model_year
WHERE baseline_run_id <> r.run_id
