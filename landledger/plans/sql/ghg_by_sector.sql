-- uses: stated_totals
SELECT run_id, model_year,
       sum(tonnes) FILTER (sector = 'Agricultural Landuse') / 1e6 AS agricultural_mt,
       sum(tonnes) FILTER (sector = 'Agricultural Management') / 1e6 AS management_mt,
       sum(tonnes) FILTER (sector = 'Non-Agricultural Landuse') / 1e6 AS non_agricultural_mt,
       sum(tonnes) FILTER (sector = 'Transition Penalty') / 1e6 AS transition_penalty_mt,
       sum(tonnes) FILTER (sector = base_name) / 1e6 AS other_mt,
       coalesce(sum(tonnes), 0) / 1e6 AS net_mt
FROM stated_totals GROUP BY ALL
