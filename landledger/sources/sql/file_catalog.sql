SELECT file_id, run_id, file_path,
       try_cast(regexp_extract(file_path, 'out_(\d{4})', 1) AS INT) AS model_year,
       CASE WHEN contains(file_path, 'begin_end_compare') THEN 'begin_end_year'
            ELSE 'single_year' END AS year_type,
       CASE WHEN contains(file_path, 'lucc_separate') THEN
                'lumap_separate_' || regexp_extract_all(file_path, 'lucc_separate/(.*)_\d', 1)[1]
            WHEN regexp_matches(name, '^(non_)?ag') THEN 'dvar'
            WHEN regexp_matches(name, '^(Non-)?Agriculture Landuse_\d\d') THEN 'lumap_separate'
            WHEN regexp_matches(name, '^(crosstab|switches)') THEN 'cross_table'
            ELSE regexp_extract_all(name, '^(ammap|GHG|lumap|lmmap|water|quantity|revenue|cost)')[1]
       END AS category,
       regexp_replace(left(name, length(name) - length(extension)), '_\d{4}.*\d{2}', '', 'g')
           AS base_name,
       extension
FROM (SELECT *, string_split(file_path, '/')[-1] AS name,
             regexp_extract(ltrim(name, '.'), '\.[^.]*$') AS extension
      FROM run_files
      WHERE contains(file_path, 'out_'))
