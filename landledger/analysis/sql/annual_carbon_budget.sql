-- uses: ghg_net_and_cumulative
SELECT *, sum(net_mt) OVER (PARTITION BY run_id ORDER BY model_year) AS cumulative_mt
FROM (SELECT y.run_id, y.model_year,
             a.net_mt + (b.net_mt - a.net_mt) * (y.model_year - a.model_year)
                 / greatest(b.model_year - a.model_year, 1) AS net_mt,
             a.model_year < y.model_year AS interpolated
      FROM (SELECT run_id, unnest(generate_series(min(model_year), max(model_year)))::INT AS model_year
            FROM ghg_net_and_cumulative GROUP BY run_id) y
      ASOF JOIN ghg_net_and_cumulative a ON a.run_id = y.run_id AND y.model_year >= a.model_year
      ASOF JOIN ghg_net_and_cumulative b ON b.run_id = y.run_id AND y.model_year <= b.model_year)
