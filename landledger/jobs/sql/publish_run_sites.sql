-- uses: shown_figures
SELECT run_id, report_file, count(*) AS n_values, sum(abs(amount)) AS abs_sum,
       (SELECT coalesce(string_agg(template_id, '|' ORDER BY template_id), '') FROM page_templates
        WHERE contains(report_file, page_keyword) AND NOT contains(report_file, 'html')
          AND regexp_matches(file_text, '<div[^>]*\sclass=["'']content["'']')) AS page_ids
FROM shown_figures
GROUP BY run_id, report_file
