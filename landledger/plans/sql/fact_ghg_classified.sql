-- uses: reported_emissions
SELECT * EXCLUDE (mt, land_class) FROM reported_emissions
