-- uses: input_counts
SELECT run_id, model_year, count(first_at)::INT AS inputs_seen,
       CASE WHEN min(n_files) > 0 THEN max(first_at) END AS ready_at
FROM input_counts WHERE needed GROUP BY ALL HAVING max(n_files) > 0
