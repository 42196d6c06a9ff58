"""Models trained across runs: emulation, clustering, water risk, anomaly detection and rules."""
