-- uses: stream_ghg_net, stream_water_alerts
SELECT run_id, model_year, net_mt, coalesce(n_files, 0) AS n_files,
       coalesce(n_alerts, 0) AS n_alerts, 0 AS load_no
FROM stream_ghg_net
FULL JOIN (SELECT run_id, model_year, count(*) AS n_alerts FROM stream_water_alerts GROUP BY ALL)
    USING (run_id, model_year)
