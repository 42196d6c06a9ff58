-- uses: land_flows
SELECT run_id, model_year, land_use, coalesce(kept, 0) AS kept_km2, coalesce(gained, 0) AS gained_km2,
       coalesce(lost, 0) AS lost_km2, main_destination
FROM (SELECT run_id, model_year, from_label AS land_use,
             sum(area_km2) FILTER (from_label = to_label) AS kept,
             sum(area_km2) FILTER (from_label <> to_label) AS lost,
             first(to_label ORDER BY area_km2 DESC, to_label) FILTER (from_label <> to_label)
                 AS main_destination
      FROM land_flows GROUP BY ALL)
FULL JOIN (SELECT run_id, model_year, to_label AS land_use, sum(area_km2) AS gained
           FROM land_flows WHERE from_label <> to_label GROUP BY ALL)
    USING (run_id, model_year, land_use)
