"""Models fitted on historical data: ratings, calibration, activity tiers, latency baselines and feed anomalies."""
