-- uses: ghg_net_and_cumulative
SELECT model_year, grouping(s, o, m)::INT AS level, coalesce(s, '') AS study,
       coalesce(o, '') AS objective, coalesce(m, '') AS limit_mode, count(*) AS n_runs,
       avg(net_mt) AS mean_mt, min(net_mt) AS min_mt, max(net_mt) AS max_mt
FROM ghg_net_and_cumulative
JOIN (SELECT run_id, coalesce(lower(study), '') AS s, coalesce(lower(objective), '') AS o,
             coalesce(lower(limit_mode), '') AS m
      FROM scenario_runs) USING (run_id)
GROUP BY model_year, CUBE (s, o, m)
