"""Tallyhouse: ingestion, analytics, anomaly detection and forecasting for card and bank transactions."""

__version__ = "0.1.0"
