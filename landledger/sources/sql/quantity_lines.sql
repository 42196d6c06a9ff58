-- The quantity feed without repeats, with null for missing numbers.
SELECT DISTINCT * REPLACE (CASE WHEN isfinite(prod_base) THEN prod_base END AS prod_base,
                           CASE WHEN isfinite(prod_target) THEN prod_target END AS prod_target)
FROM quantity_rows
