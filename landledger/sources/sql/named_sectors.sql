-- The base names of the four named emission sectors.
SELECT *
FROM (VALUES ('GHG_emissions_separate_agricultural_landuse', 'Agricultural Landuse'),
             ('GHG_emissions_separate_agricultural_management', 'Agricultural Management'),
             ('GHG_emissions_separate_no_ag_reduction', 'Non-Agricultural Landuse'),
             ('GHG_emissions_separate_transition_penalty', 'Transition Penalty'))
    AS listed(base_name, sector)
