"""Models fitted to telemetry: failure risk, operating regimes, energy, production and anomalies."""
