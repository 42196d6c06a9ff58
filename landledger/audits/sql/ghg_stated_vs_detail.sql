-- uses: ghg_matrix, reported_emissions
SELECT *, CASE WHEN stated_t IS NULL THEN 'no_total'
               WHEN abs(kept_t - stated_t) <= 0.125 THEN 'match'
               WHEN abs(kept_t + dropped_t - stated_t) <= 0.125 THEN 'dropped_rows'
               ELSE 'unexplained' END AS status
FROM (SELECT c.run_id, c.model_year, c.sector,
             sum(c.tonnes) FILTER (row_label = 'SUM' AND col_group = 'SUM') AS stated_t,
             coalesce(sum(kept.tonnes), 0) AS kept_t,
             coalesce(sum(c.tonnes) FILTER (kept.run_id IS NULL AND row_label IS DISTINCT FROM 'SUM'
                                            AND col_group IS DISTINCT FROM 'SUM'), 0) AS dropped_t
      FROM ghg_matrix c LEFT JOIN reported_emissions kept USING (file_id, row_no, col_no)
      WHERE c.sector IN ('Agricultural Landuse', 'Agricultural Management', 'Non-Agricultural Landuse')
      GROUP BY ALL)
