"""Batch jobs that apply operators and models and publish the results. Safe to retry after any interruption."""
