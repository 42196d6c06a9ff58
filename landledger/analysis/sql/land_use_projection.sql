-- uses: land_flows, newest_crosstabs
WITH RECURSIVE last_flows AS (
    SELECT * FROM land_flows
    SEMI JOIN (SELECT run_id, max(model_year) AS model_year FROM newest_crosstabs
               WHERE base_name = 'crosstab-lumap' GROUP BY ALL) USING (run_id, model_year)
), held AS (
    SELECT run_id, 0 AS step, to_label AS land_use, model_year AS from_year, sum(area_km2) AS area_km2
    FROM last_flows GROUP BY ALL
    UNION ALL
    SELECT h.run_id, step + 1, coalesce(to_label, land_use), from_year,
           sum(h.area_km2 * coalesce(share, 1))
    FROM held h LEFT JOIN last_flows f ON f.run_id = h.run_id AND from_label = land_use
    WHERE step < 20
    GROUP BY ALL
)
SELECT * FROM held WHERE step > 0 AND area_km2 > 0
