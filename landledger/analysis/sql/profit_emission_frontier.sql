-- uses: complete_nets, revenue_cost_profit
WITH points AS (
    SELECT run_id, study, profit_bn, net_mt, round(profit_bn, 6) AS gain, round(net_mt, 6) AS loss
    FROM scenario_runs JOIN complete_nets USING (run_id) JOIN revenue_cost_profit USING (run_id)
    WHERE study IS NOT NULL AND model_year = 2050
)
SELECT run_id, study, profit_bn, net_mt,
       NOT EXISTS (SELECT 1 FROM points o
                   WHERE o.study = p.study AND o.gain >= p.gain AND o.loss <= p.loss
                     AND (o.gain > p.gain OR o.loss < p.loss)) AS on_frontier
FROM points p
