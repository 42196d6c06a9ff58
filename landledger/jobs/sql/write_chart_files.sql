-- uses: shown_figures
WITH measures AS (
    SELECT run_id, report_file, field AS title, count(*) AS n_values, sum(abs(amount)) AS abs_sum,
           CASE WHEN starts_with(report_file, 'production_4') THEN strpos('RCP', field[1])
                WHEN starts_with(report_file, 'GHG_2_') AND field = 'Net emission' THEN 1
                ELSE 0 END AS place
    FROM shown_figures WHERE ends_with(report_file, '.csv') GROUP BY run_id, report_file, field
), labels(pattern, title, place) AS (
    VALUES ('^(production|water|GHG_[12]_)', 'year', -2), ('^(area|GHG_([3-9]|1\d))', 'Year', -2),
           ('^GHG_7', 'Irrigation', -1), ('^production_4', 'rev_color', 4),
           ('^production_4', 'cost_color', 5)
)
SELECT run_id, report_file,
       (row_number() OVER (PARTITION BY run_id, report_file ORDER BY place, title))::INTEGER AS field_no,
       title, n_values, abs_sum
FROM (FROM measures
      UNION
      SELECT run_id, report_file, labels.title, 0, 0, labels.place
      FROM measures JOIN labels ON regexp_matches(report_file, pattern))
