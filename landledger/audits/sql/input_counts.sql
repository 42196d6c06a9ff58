-- For each year of a run and each of the eleven inputs: whether it is needed, and its files.
-- uses: input_files
SELECT run_id, model_year, input_name, count(written_at) AS n_files, min(written_at) AS first_at,
       model_year > 2010 OR input_name NOT IN ('quantity', 'lumap', 'lmmap', 'switches') AS needed
FROM (SELECT *, unnest(['revenue', 'cost', 'water', 'Agricultural Landuse', 'Agricultural Management',
                        'Non-Agricultural Landuse', 'Transition Penalty',
                        'quantity', 'lumap', 'lmmap', 'switches']) AS input_name
      FROM (SELECT DISTINCT run_id, model_year FROM input_files))
LEFT JOIN input_files USING (run_id, model_year, input_name)
GROUP BY ALL
