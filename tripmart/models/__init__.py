"""Models trained on stored trips: quotes, forecasts, zone types and anomaly detection.

All models are deterministic and train on the full set of deduplicated trips.
"""
