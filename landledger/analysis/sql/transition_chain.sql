-- uses: land_flows
WITH RECURSIVE steps AS (
    SELECT *, dense_rank() OVER (PARTITION BY run_id ORDER BY model_year) AS step,
           (count(DISTINCT model_year) OVER (PARTITION BY run_id))::INT AS n_steps
    FROM land_flows
), held AS (
    SELECT run_id, from_label AS origin, to_label AS label, area_km2, step, n_steps
    FROM steps WHERE step = 1
    UNION ALL
    SELECT h.run_id, origin, coalesce(to_label, label), sum(h.area_km2 * coalesce(share, 1)),
           h.step + 1, h.n_steps
    FROM held h
    LEFT JOIN steps s ON s.run_id = h.run_id AND s.step = h.step + 1 AND from_label = label
    WHERE h.step < h.n_steps
    GROUP BY ALL
)
SELECT run_id, origin, label AS final_use, area_km2, n_steps
FROM held WHERE step = n_steps AND area_km2 > 0
