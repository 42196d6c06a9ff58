-- uses: input_files
SELECT run_id, model_year, input_name, count(DISTINCT tile) AS n_tiles, run_tiles
FROM (SELECT *, regexp_extract(file_path, 'out_\d{4}[^/]*/(.*)/', 1) AS tile,
             count(DISTINCT tile) OVER (PARTITION BY run_id) AS run_tiles
      FROM input_files WHERE may_be_tiled AND tile <> '')
GROUP BY ALL HAVING n_tiles < run_tiles
