"""Classifiers, anomaly detectors and forecasters, fitted on DataFrames and applied as column expressions."""
