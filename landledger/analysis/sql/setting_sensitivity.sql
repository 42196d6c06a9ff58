-- uses: complete_nets
SELECT setting, count(*) AS n_runs, count(DISTINCT class) AS n_classes,
       100 * var_pop(class_mean) / nullif(var_pop(net_mt), 0) AS explained_pct,
       max(class_mean) - min(class_mean) AS range_mt
FROM (SELECT *, avg(net_mt) OVER (PARTITION BY setting, class) AS class_mean
      FROM (SELECT net_mt,
                   unnest(['study', 'objective', 'limit_mode', 'resolution', 'carbon_price',
                           'ghg_target_mt']) AS setting,
                   unnest([lower(study), lower(objective), lower(limit_mode), resolution::VARCHAR,
                           try_cast(floor(carbon_price / 50) AS BIGINT)::VARCHAR,
                           try_cast(floor(ghg_target_mt / 25) AS BIGINT)::VARCHAR]) AS class
            FROM complete_nets JOIN scenario_runs USING (run_id))
      WHERE class IS NOT NULL)
GROUP BY setting
