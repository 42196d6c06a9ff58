-- uses: land_flows, land_gains_and_losses
SELECT run_id, model_year, changed_km2, net_km2, coalesce(swapped, 0) AS exchange_km2,
       changed_km2 - net_km2 - exchange_km2 AS shift_km2
FROM (SELECT run_id, model_year, sum(lost_km2) AS changed_km2,
             sum(abs(gained_km2 - lost_km2)) / 2 AS net_km2
      FROM land_gains_and_losses GROUP BY ALL)
LEFT JOIN (SELECT run_id, model_year, sum(least(a.area_km2, b.area_km2)) AS swapped
           FROM land_flows a JOIN land_flows b USING (run_id, model_year)
           WHERE a.from_label = b.to_label AND a.to_label = b.from_label
             AND a.from_label <> a.to_label
           GROUP BY ALL) USING (run_id, model_year)
WHERE changed_km2 > 0
