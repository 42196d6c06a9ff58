-- The water feed without repeats, with volumes as numbers and null for missing ones.
SELECT file_id, row_no, run_id, model_year, written_at, region_name,
       volumes[1] AS required_ml, volumes[2] AS limit_ml, volumes[3] AS abs_diff_ml,
       CASE WHEN isfinite(share_pct) THEN share_pct END AS share_pct
FROM (SELECT *,
             [CASE WHEN regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                    AND isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) END
              FOR t IN [replace(v, ',', '') FOR v IN [required_ml, limit_ml, abs_diff_ml]]] AS volumes
      FROM (SELECT DISTINCT * FROM water_rows))
