-- uses: stated_totals
SELECT *, sum(net_mt) OVER (PARTITION BY run_id ORDER BY model_year) AS cumulative_mt
FROM (SELECT run_id, model_year, coalesce(sum(tonnes), 0) / 1e6 AS net_mt
      FROM stated_totals GROUP BY ALL)
