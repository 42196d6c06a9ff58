-- uses: stream_file_ingest
SELECT run_id, model_year, region_name, count(*) AS n_lines,
       CASE WHEN count(*) = 1 THEN max(required_ml) END AS required_ml,
       CASE WHEN count(*) = 1 THEN max(share_pct) END AS share_pct
FROM stream_file_ingest WHERE region_name IS NOT NULL GROUP BY ALL
