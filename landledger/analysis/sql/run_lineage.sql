WITH RECURSIVE rooted AS (
    SELECT run_id, run_id AS root_run_id, 0 AS depth FROM scenario_runs
    WHERE baseline_run_id IS NULL OR baseline_run_id = run_id
       OR baseline_run_id NOT IN (SELECT run_id FROM scenario_runs)
    UNION ALL
    SELECT child.run_id, root_run_id, depth + 1
    FROM rooted JOIN scenario_runs child
      ON child.baseline_run_id = rooted.run_id AND child.run_id <> rooted.run_id
)
SELECT run_id, root_run_id, depth, family_size
FROM scenario_runs
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY root_run_id) AS family_size FROM rooted) USING (run_id)
