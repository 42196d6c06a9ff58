-- uses: stated_totals
WITH sums AS (
    SELECT run_id, model_year, sector, coalesce(sum(tonnes), 0) / 1e6 AS mt
    FROM stated_totals GROUP BY ALL
), pairs AS (
    SELECT DISTINCT r.run_id, baseline_run_id, a.model_year
    FROM scenario_runs r
    JOIN sums a ON a.run_id = r.run_id
    JOIN sums b ON b.run_id = baseline_run_id AND b.model_year = a.model_year
    WHERE baseline_run_id <> r.run_id
)
SELECT p.run_id, p.model_year, sector, baseline_run_id,
       coalesce(sum(mt) FILTER (side = p.run_id), 0) AS run_mt,
       coalesce(sum(mt) FILTER (side = baseline_run_id), 0) AS baseline_mt,
       run_mt - baseline_mt AS delta_mt
FROM (SELECT *, unnest([run_id, baseline_run_id]) AS side FROM pairs) p
JOIN sums s ON s.run_id = side AND s.model_year = p.model_year
GROUP BY p.run_id, p.model_year, sector, baseline_run_id
