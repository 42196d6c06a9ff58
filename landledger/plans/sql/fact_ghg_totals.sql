-- uses: stated_totals
SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY model_year, tonnes NULLS LAST, file_id)
           AS sort_no
FROM (SELECT file_id, run_id, model_year, sector, sum(tonnes) AS tonnes FROM stated_totals GROUP BY ALL)
