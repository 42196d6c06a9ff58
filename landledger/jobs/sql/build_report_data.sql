-- uses: family_files, broken_file_quarantine, production_report_job, money_report_job
-- uses: area_report_job, transition_report_job, ghg_report_job, water_report_job
WITH inputs AS (
    SELECT f.run_id,
           CASE WHEN f.family = 'quantity' THEN 'production'
                WHEN f.family IN ('revenue', 'cost') THEN 'money'
                WHEN f.family IN ('lumap', 'lmmap', 'switches') THEN 'area'
                ELSE f.family END AS subject,
           count(*) - count(reason) AS sound_files, count(reason) AS broken_files,
           min(f.model_year) FILTER (reason IS NULL) AS first_year,
           max(f.model_year) FILTER (reason IS NULL) AS last_year
    FROM family_files f LEFT JOIN broken_file_quarantine USING (file_id)
    GROUP BY ALL
), outputs AS (
    SELECT run_id, 'production' AS subject, count(*) AS n FROM production_report_job GROUP BY ALL
    UNION ALL SELECT run_id, 'money', count(*) FROM money_report_job GROUP BY ALL
    UNION ALL SELECT run_id, 'area', count(*) FROM area_report_job GROUP BY ALL
    UNION ALL SELECT run_id, 'transition', count(*) FROM transition_report_job GROUP BY ALL
    UNION ALL SELECT run_id, 'ghg', count(*) FROM ghg_report_job GROUP BY ALL
    UNION ALL SELECT run_id, 'water', count(*) FROM water_report_job GROUP BY ALL
)
SELECT inputs.*, coalesce(n, 0) AS result_rows FROM inputs LEFT JOIN outputs USING (run_id, subject)
