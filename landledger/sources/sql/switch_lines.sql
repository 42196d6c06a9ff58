-- The management lines of the switch feed without repeats, with null for missing numbers.
SELECT DISTINCT * REPLACE (CASE WHEN isfinite(area_prior) THEN area_prior END AS area_prior,
                           CASE WHEN isfinite(area_after) THEN area_after END AS area_after)
FROM switch_rows
WHERE base_name LIKE '%switches%amstat%'
