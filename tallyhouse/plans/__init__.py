"""Skew-resistant query plans for data in which one key holds a large share of the rows.

A standard window, join or percentile sends all rows for a key to a single task. The operators use these
combinations of sampling, pre-aggregation, windows and joins instead, with identical results.
"""
