-- uses: reported_emissions
SELECT run_id, model_year, sum(mt) FILTER (irrigation = 'dry') AS dry_mt,
       sum(mt) FILTER (irrigation = 'irr') AS irr_mt,
       sum(mt) FILTER (coalesce(irrigation, '') NOT IN ('dry', 'irr')) AS other_mt
FROM reported_emissions WHERE sector = 'Agricultural Management' GROUP BY ALL
