"""Analyses of the archives and logs: data quality, detectors, congestion, travel times, incidents, weather."""
