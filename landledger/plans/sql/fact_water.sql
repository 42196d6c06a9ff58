-- uses: water_lines
SELECT * EXCLUDE (written_at) FROM water_lines
