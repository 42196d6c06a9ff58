"""Writers for the files that chart pages consume: wide CSV, nested JSON and HTML heatmaps."""
