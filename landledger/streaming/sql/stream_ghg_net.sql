-- uses: stated_totals
SELECT run_id, model_year, coalesce(sum(tonnes), 0) / 1e6 AS net_mt,
       count(DISTINCT file_id) AS n_files, max(written_at) AS updated_at
FROM stated_totals GROUP BY ALL
