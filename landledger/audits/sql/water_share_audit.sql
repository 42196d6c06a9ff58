-- uses: water_lines
SELECT file_id, row_no, run_id, model_year, region_name,
       CASE WHEN required_ml IS NULL OR limit_ml IS NULL THEN 'bad_number'
            WHEN limit_ml <= 0 THEN 'no_limit'
            WHEN share_pct IS NULL THEN 'no_share'
            WHEN abs(share_pct - computed_pct) > 0.01 THEN 'share_mismatch' END AS problem,
       share_pct AS stated_pct, computed_pct
FROM (SELECT *, CASE WHEN limit_ml > 0 THEN required_ml / limit_ml * 100 END AS computed_pct
      FROM water_lines)
WHERE problem IS NOT NULL
