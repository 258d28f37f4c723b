"""Shared test utilities: row builders, synthetic tables and comparison helpers."""
