-- The 2050 net of the runs that state a total in each named sector.
-- uses: stated_totals, named_sectors
SELECT run_id, sum(tonnes) / 1e6 AS net_mt
FROM stated_totals LEFT JOIN named_sectors named USING (base_name)
WHERE model_year = 2050 AND tonnes IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT named.sector) = 4
